-- uses: snapshot_kpi_timeline
SELECT * EXCLUDE (live_change)
FROM snapshot_kpi_timeline
QUALIFY run_id = max(run_id) OVER (PARTITION BY feed_id, report_date)
