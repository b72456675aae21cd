-- uses: outages
SELECT report, source_file, source_row, report_date, event_ts, status
FROM outages
WHERE event_ts >= report_date AND event_ts < report_date + 1 AND (report = 'permit' OR is_live)
