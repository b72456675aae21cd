-- uses: run_rows
SELECT feed_id, report_date, report, record_no,
    min(run_id) OVER (PARTITION BY feed_id, report_date, report, record_no) AS first_run_id,
    run_id AS last_run_id,
    status, is_live, event_ts, end_ts, consumers, load_mw, is_current AS in_current
FROM run_rows
WHERE record_no <> ''
QUALIFY row_number() OVER (
    PARTITION BY feed_id, report_date, report, record_no ORDER BY run_id DESC, source_row DESC
) = 1
