-- uses: ordered_runs, run_files, run_rows
WITH lists AS (
    SELECT r.feed_id, r.report_date, r.run_id, r.report, NULL AS source_row,
        coalesce(headers, []) AS texts
    FROM run_files r JOIN report_files USING (file_id)
    UNION ALL
    SELECT feed_id, report_date, run_id, report, source_row, cells
    FROM run_rows JOIN sheet_rows USING (file_id, source_row)
), contents AS (
    SELECT feed_id, report_date, run_id, list(
        (report, list_filter(list_zip(texts, range(len(texts))), lambda e: e[1] IS NOT NULL))
        ORDER BY report, source_row NULLS FIRST
    ) AS content
    FROM lists
    GROUP BY ALL
), decided AS (
    SELECT feed_id, report_date, run_id, previous_run_id,
        if(content IS NOT DISTINCT FROM lag(content) OVER (
            PARTITION BY feed_id, report_date ORDER BY run_id
        ), 'skipped', 'published') AS action
    FROM ordered_runs JOIN contents USING (feed_id, report_date, run_id)
)
SELECT *, max(run_id) FILTER (action = 'published') OVER (
    PARTITION BY feed_id, report_date ORDER BY run_id
) AS serving_run_id
FROM decided
