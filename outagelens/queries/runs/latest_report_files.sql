-- uses: finished_reports
SELECT feed_id, report_date, run_id, report, file_id, path, modified_at
FROM finished_reports
WHERE path NOT IN (SELECT path FROM seen_files)
QUALIFY row_number() OVER (
    PARTITION BY feed_id, report_date, run_id, report ORDER BY modified_at DESC, file_id DESC
) = 1
