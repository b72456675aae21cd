-- uses: run_files
WITH ready AS (
    SELECT r.feed_id, r.report_date, r.run_id, is_current, max(modified_at) AS ready_at
    FROM run_files r JOIN report_files USING (file_id)
    GROUP BY ALL
), flagged AS (
    SELECT *, EXISTS (
        FROM ready newer
        WHERE newer.feed_id = ready.feed_id AND newer.report_date = ready.report_date
            AND newer.run_id > ready.run_id AND newer.ready_at < ready.ready_at
    ) AS late
    FROM ready
), gaps AS (
    SELECT *, CASE WHEN NOT late THEN (epoch_us(ready_at) - epoch_us(lag(ready_at) OVER (
        PARTITION BY feed_id, report_date, late ORDER BY ready_at
    ))) / 1e6 END AS gap
    FROM flagged
)
SELECT
    feed_id, report_date, count(*) AS runs, count(ready_at) AS complete_runs,
    count(*) FILTER (late) AS late_runs, max(gap) AS longest_gap_s,
    count(*) FILTER (gap > 300) AS long_gaps,
    max(ready_at) FILTER (gaps.is_current) AS last_ready_at
FROM complete_snapshots LEFT JOIN gaps USING (feed_id, report_date, run_id)
GROUP BY feed_id, report_date
