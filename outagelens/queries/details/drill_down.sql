-- uses: outages
WITH shown (report, source_file, source_row, trip_headers, texts) AS (
    SELECT 'permit', source_file, source_row, false, [
        record_no, circle_name, division_name, gss_pss_name, outage_type, status,
        ptw_issued_date, ptw_issued_time, load_mw, feeder_name, work_description, ptw_returned_at
    ] FROM permit_rows
    UNION ALL SELECT 'trip', source_file, source_row, false, [
        record_no, circle_name, division_name, gss_pss_name, NULL, status,
        NULL, NULL, load_mw, feeder_name, NULL, NULL
    ] FROM trip_rows
    UNION ALL SELECT 'trip', source_file, source_row, true, [
        record_no, circle_name, division_name, status, interruption_start_time,
        interruption_end_time, isolation_type, load_mw, gss_pss_name, feeder_name, cause, remarks
    ] FROM trip_rows
)
SELECT view_id, report, source_file, source_row,
    list_transform(texts, lambda text: coalesce(text, '')) AS cells
FROM saved_views chosen
JOIN outages outage ON ${passes_filters}
JOIN shown USING (report, source_file, source_row)
WHERE view_name = 'ptw_all' AND report = 'permit'
    OR view_name = 'ptw_live' AND report = 'permit' AND is_live
    OR view_name = 'trip_all' AND trip_headers
    OR view_name = 'trip_live' AND trip_headers AND is_live
    OR view_name IN ('consumers', 'mw') AND NOT trip_headers AND is_live
