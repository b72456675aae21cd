-- uses: prepare_trips
WITH starts AS (
    SELECT DISTINCT substation, feeder, event_ts FROM prepare_trips
    WHERE substation <> '' AND feeder <> ''
), wide AS (
    SELECT substation, opens, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
        count(DISTINCT feeder) AS feeders, count(*) AS trips, known_feeders
    FROM starts
    JOIN (SELECT DISTINCT substation, date_trunc('minute', event_ts) AS opens FROM starts)
        USING (substation)
    JOIN (SELECT substation, count(DISTINCT feeder) AS known_feeders FROM starts GROUP BY ALL)
        USING (substation)
    WHERE event_ts >= opens AND event_ts < opens + INTERVAL 5 MINUTE
    GROUP BY substation, opens, known_feeders
    HAVING feeders > 1 AND 4 * feeders >= known_feeders
)
SELECT * EXCLUDE (opens) FROM wide
QUALIFY (opens - lag(opens) OVER (PARTITION BY substation ORDER BY opens) < INTERVAL 5 MINUTE)
    IS NOT TRUE
