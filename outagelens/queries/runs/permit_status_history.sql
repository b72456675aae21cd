-- uses: run_rows
WITH listings AS (
    SELECT feed_id, report_date, record_no, run_id,
        last(coalesce(nullif(${plain_status}, ''), 'UNKNOWN') ORDER BY source_row) AS state
    FROM run_rows
    WHERE report = 'permit' AND record_no <> ''
    GROUP BY ALL
), islands AS (
    SELECT *,
        row_number() OVER (PARTITION BY feed_id, report_date, record_no ORDER BY run_id)
        - row_number() OVER (PARTITION BY feed_id, report_date, record_no, state ORDER BY run_id)
        AS island
    FROM listings
), stretches AS (
    SELECT feed_id, report_date, record_no, state, island,
        min(run_id) AS from_run_id, count(*) AS runs
    FROM islands
    GROUP BY ALL
)
SELECT feed_id, report_date, record_no, (row_number() OVER permit)::INT AS version,
    state AS status, from_run_id, lead(from_run_id) OVER permit AS to_run_id, runs
FROM stretches
WINDOW permit AS (PARTITION BY feed_id, report_date, record_no ORDER BY from_run_id)
