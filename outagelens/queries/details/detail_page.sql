-- uses: drill_down, search_rows
SELECT
    view_id,
    (row_number() OVER (
        PARTITION BY view_id ORDER BY report, source_file, source_row
    ))::INT AS position,
    report, source_file, source_row, cells,
    count(*) OVER (PARTITION BY view_id) AS total,
    total > 500 AS truncated
FROM search_rows JOIN drill_down USING (view_id, report, source_file, source_row)
QUALIFY position <= 500
