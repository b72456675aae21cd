-- uses: returned_permits, prepare_trips
WITH intervals AS (
    FROM (
        SELECT feeder, event_ts, end_ts, 'permit' AS report FROM returned_permits
        UNION ALL SELECT feeder, event_ts, end_ts, 'trip' FROM prepare_trips
    )
    WHERE feeder <> '' AND end_ts > event_ts
), openings AS (
    SELECT DISTINCT feeder, event_ts AS start_ts
    FROM intervals i
    WHERE NOT EXISTS (
        FROM intervals earlier
        WHERE earlier.feeder = i.feeder
            AND earlier.event_ts < i.event_ts AND earlier.end_ts >= i.event_ts
    )
)
SELECT i.feeder, start_ts, max(i.end_ts) AS end_ts,
    (epoch_us(max(i.end_ts)) - epoch_us(start_ts)) / 6e7 AS minutes,
    count(*) FILTER (report = 'permit') AS permits, count(*) FILTER (report = 'trip') AS trips
FROM intervals i ASOF JOIN openings o ON i.feeder = o.feeder AND i.event_ts >= o.start_ts
GROUP BY i.feeder, start_ts
