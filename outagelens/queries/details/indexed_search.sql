-- uses: search_rows
SELECT view_id, report, source_file, source_row, first_match FROM search_rows
