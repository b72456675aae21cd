-- uses: drill_down
SELECT view_id, report, source_file, source_row,
    CASE WHEN search_text <> '' THEN list_position(
        list_transform(cells, lambda cell: contains(lower(cell), lower(search_text))), true
    ) END AS first_match
FROM drill_down JOIN saved_views USING (view_id)
WHERE coalesce(search_text, '') = '' OR first_match IS NOT NULL
