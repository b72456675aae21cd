-- uses: run_files, run_rows
WITH counted AS (
    SELECT feed_id, report_date, run_id, report, count(*) AS n, to_json((
        record_no, circle, division, substation, outage_type, isolation_type, status, is_live,
        consumers + 0, load_mw + 0, event_ts, end_ts, duration_min, shift, hour
    ))::VARCHAR AS content
    FROM run_rows
    GROUP BY ALL
), sizes AS (
    SELECT f.feed_id, f.report_date, f.run_id, f.report, f.previous_run_id, content,
        coalesce(sum(n) FILTER (c.run_id = f.run_id), 0) AS now,
        coalesce(sum(n) FILTER (c.run_id = f.previous_run_id), 0) AS was
    FROM run_files f
    LEFT JOIN counted c ON c.feed_id = f.feed_id AND c.report_date = f.report_date
        AND c.report = f.report AND c.run_id IN (f.run_id, f.previous_run_id)
    GROUP BY ALL
)
SELECT feed_id, report_date, run_id, report, previous_run_id,
    sum(now - least(now, was))::BIGINT AS added,
    sum(was - least(now, was))::BIGINT AS removed,
    sum(least(now, was))::BIGINT AS unchanged
FROM sizes
GROUP BY ALL
