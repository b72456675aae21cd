-- uses: ordered_runs
SELECT *, unnest(['permit', 'trip']) AS report, unnest([permit_file_id, trip_file_id]) AS file_id
FROM ordered_runs
