-- uses: ordered_runs, conform_report, bindings
WITH telling AS (
    SELECT r.feed_id, r.report_date, r.run_id, file_id,
        lead(r.run_id) OVER one_day AS next_run_id,
        lead(file_id) OVER one_day AS next_file_id,
        lead(modified_at) OVER one_day AS noticed_at
    FROM ordered_runs r JOIN report_files ON file_id = trip_file_id
    WHERE file_id IN (SELECT file_id FROM bindings WHERE role = 'status' AND position IS NOT NULL)
    WINDOW one_day AS (PARTITION BY r.feed_id, r.report_date ORDER BY r.run_id)
), listed AS (
    SELECT file_id, record_no, bool_or(is_live) AS live
    FROM conform_report WHERE record_no <> '' GROUP BY ALL
)
SELECT feed_id, report_date, now.record_no, run_id, next_run_id,
    if(later.live IS NULL, 'absent', 'not_live') AS reason, noticed_at
FROM telling
JOIN listed now USING (file_id)
LEFT JOIN listed later ON later.file_id = next_file_id AND later.record_no = now.record_no
WHERE now.live AND next_run_id IS NOT NULL AND NOT coalesce(later.live, false)
