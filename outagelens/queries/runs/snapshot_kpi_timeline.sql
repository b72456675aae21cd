-- uses: ordered_runs, run_rows
SELECT *, live_permits + live_trips - lag(live_permits + live_trips) OVER (
    PARTITION BY feed_id, report_date ORDER BY run_id
) AS live_change
FROM (
    SELECT feed_id, report_date, run_id, ${eight_figures}
    FROM ordered_runs LEFT JOIN run_rows USING (feed_id, report_date, run_id)
    GROUP BY feed_id, report_date, run_id
)
