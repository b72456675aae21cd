-- uses: trip_times
SELECT text, ts, count(*) AS n
FROM (SELECT unnest([interruption_start_time, interruption_end_time]) AS text FROM trip_rows)
LEFT JOIN trip_times USING (text)
WHERE text IS NOT NULL
GROUP BY ALL
