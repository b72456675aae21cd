-- uses: issue_texts, permit_times, archive_numbers
SELECT
    source_file, source_row, report_date, record_no,
    circle_name AS circle, division_name AS division,
    gss_pss_name AS substation, feeder_name AS feeder,
    outage_type, isolation_type, status,
    'ISSUED' IS NOT DISTINCT FROM ${plain_status} AS is_live,
    coalesce(people.number, 0) AS consumers,
    coalesce(power.number, 0) AS load_mw,
    issued.ts AS event_ts,
    ${shift_of_event} AS shift,
    hour(event_ts)::INT AS hour
FROM issue_texts raw
JOIN permit_times issued ON issued.text = raw.issue_text
LEFT JOIN archive_numbers people ON people.text = raw.no_of_cons_affected
LEFT JOIN archive_numbers power ON power.text = raw.load_mw
