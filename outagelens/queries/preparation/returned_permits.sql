-- uses: prepare_permits, permit_times
SELECT permit.*, ts AS end_ts
FROM prepare_permits permit
JOIN permit_rows USING (source_file, source_row)
JOIN permit_times ON text = ptw_returned_at
