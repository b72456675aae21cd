-- uses: complete_snapshots
SELECT *, lag(run_id) OVER (PARTITION BY feed_id, report_date ORDER BY run_id) AS previous_run_id
FROM complete_snapshots
WHERE complete
