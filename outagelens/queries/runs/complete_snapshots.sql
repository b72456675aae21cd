-- uses: finished_reports
WITH picks AS (
    SELECT feed_id, report_date, run_id,
        last(file_id ORDER BY modified_at, file_id) FILTER (report = 'permit') AS permit_file_id,
        last(file_id ORDER BY modified_at, file_id) FILTER (report = 'trip') AS trip_file_id,
        permit_file_id IS NOT NULL AND trip_file_id IS NOT NULL AS complete
    FROM (SELECT DISTINCT feed_id, report_date, run_id FROM report_files)
    LEFT JOIN finished_reports USING (feed_id, report_date, run_id)
    GROUP BY feed_id, report_date, run_id
)
SELECT *, complete AND row_number() OVER (
    PARTITION BY feed_id, report_date, complete ORDER BY run_id DESC
) = 1 AS is_current
FROM picks
