-- uses: run_rows, shown_columns
SELECT
    r.feed_id, r.report_date,
    row_number() OVER (PARTITION BY r.feed_id, r.report_date ORDER BY report, source_row)
        AS position,
    report, source_row,
    list_transform(permit_file.places, lambda i: CASE
        WHEN report = 'permit' THEN sheet_rows.cells[i]
        WHEN permit_file.headers[i] IS NOT NULL
        THEN sheet_rows.cells[list_position(own_file.headers, permit_file.headers[i])]
    END) AS cells
FROM run_rows r
JOIN sheet_rows USING (file_id, source_row)
JOIN shown_columns own_file USING (file_id)
JOIN shown_columns permit_file ON permit_file.file_id = r.permit_file_id
WHERE is_current AND is_live
