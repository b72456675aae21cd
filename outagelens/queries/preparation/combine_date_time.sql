-- uses: issue_texts, permit_times
SELECT source_file, source_row, ptw_issued_date, ptw_issued_time, ts AS event_ts
FROM issue_texts LEFT JOIN permit_times ON text = issue_text
