-- uses: publish_if_changed, run_rows
WITH versions AS (
    SELECT feed_id, report_date, run_id, count(source_row) AS n,
        report_date < DATE '2024-04-14' AS closed,
        NOT closed OR run_id = max(run_id) OVER (PARTITION BY feed_id, report_date) AS stays
    FROM publish_if_changed
    LEFT JOIN run_rows USING (feed_id, report_date, run_id)
    WHERE action = 'published'
    GROUP BY feed_id, report_date, run_id
)
SELECT feed_id, report_date, max(run_id) AS serving_run_id, closed,
    count(*) FILTER (stays) AS versions_kept, sum(if(stays, n, 0))::BIGINT AS rows_kept,
    count(*) FILTER (NOT stays) AS versions_removed, sum(if(stays, 0, n))::BIGINT AS rows_removed
FROM versions
GROUP BY ALL
