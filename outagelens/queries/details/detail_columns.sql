-- uses: run_rows, shown_columns
SELECT file_id, source_row,
    list_transform(places, lambda i: shown_columns.headers[i]) AS headers,
    list_transform(places, lambda i: sheet_rows.cells[i]) AS cells,
    CASE WHEN len(places) <= 11 THEN duration_min END AS duration_min
FROM run_rows JOIN sheet_rows USING (file_id, source_row) JOIN shown_columns USING (file_id)
WHERE is_current
