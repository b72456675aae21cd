-- uses: kpi_summary, hourly_trend
SELECT total_permits AS permits, hour, coalesce(n, 0) AS n, peak_hour
FROM kpi_summary LEFT JOIN (FROM hourly_trend ORDER BY n DESC, hour LIMIT 1) ON true
