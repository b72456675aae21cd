-- uses: prepare_trips
WITH gaps AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY feeder ORDER BY event_ts) AS gap
    FROM prepare_trips
    WHERE feeder <> ''
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY feeder ORDER BY event_ts)
            AS burst
    FROM gaps
)
SELECT feeder, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS trips,
    max(consumers) AS max_consumers
FROM numbered
GROUP BY feeder, burst
HAVING count(*) >= 3
