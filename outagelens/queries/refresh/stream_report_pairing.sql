-- uses: finished_reports
SELECT feed_id, report_date, run_id,
    min(modified_at) FILTER (report = 'permit') AS permit_at,
    min(modified_at) FILTER (report = 'trip') AS trip_at,
    CASE WHEN permit_at IS NULL THEN 'missing_permit'
         WHEN trip_at IS NULL THEN 'missing_trip'
         WHEN abs(epoch_us(permit_at) - epoch_us(trip_at)) <= 120e6 THEN 'on_time'
         ELSE 'late' END AS state
FROM finished_reports
GROUP BY feed_id, report_date, run_id
