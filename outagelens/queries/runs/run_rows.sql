-- uses: run_files, conform_report
SELECT * FROM run_files JOIN conform_report USING (file_id, report)
