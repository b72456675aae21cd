-- uses: outages
SELECT report, source_file, source_row, record_no, status, is_live, event_ts,
    count(*) OVER (PARTITION BY report, record_no) AS copies,
    min(report_date) OVER (PARTITION BY report, record_no) AS first_report_date
FROM outages
WHERE record_no <> ''
QUALIFY row_number() OVER (
    PARTITION BY report, record_no ORDER BY report_date DESC, source_file DESC, source_row DESC
) = 1
UNION ALL
SELECT report, source_file, source_row, record_no, status, is_live, event_ts, 1, report_date
FROM outages
WHERE coalesce(record_no, '') = ''
