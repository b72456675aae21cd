-- uses: labelled_outages
SELECT circle, shift, n, mean_min,
    durations[(50 * n + 99) // 100] AS p50_min,
    durations[(90 * n + 99) // 100] AS p90_min,
    durations[(99 * n + 99) // 100] AS p99_min
FROM (
    SELECT circle, shift, count(*) AS n, avg(duration_min) AS mean_min,
        list(duration_min ORDER BY duration_min) AS durations
    FROM labelled_outages
    WHERE duration_min IS NOT NULL
    GROUP BY ALL
)
