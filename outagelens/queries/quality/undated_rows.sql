-- uses: outages
SELECT report, source_file, source_row, time_cells,
    if(list_bool_and(list_transform(time_cells, lambda c: coalesce(trim(c, ' '), '') <> '')),
       'invalid', 'missing') AS reason,
    if(report = 'permit', 'ISSUED', 'LIVE') IS NOT DISTINCT FROM ${plain_status} AS is_live
FROM (
    SELECT 'permit' AS report, source_file, source_row, status,
        [ptw_issued_date, ptw_issued_time] AS time_cells
    FROM permit_rows
    UNION ALL
    SELECT 'trip', source_file, source_row, status, [interruption_start_time] FROM trip_rows
)
ANTI JOIN outages USING (report, source_file, source_row)
