WITH RECURSIVE links AS (
    SELECT feeder_name AS a, backfeed_feeder AS b FROM permit_rows WHERE feeder_name <> ''
    UNION SELECT backfeed_feeder, feeder_name FROM permit_rows WHERE backfeed_feeder <> ''
), reached AS (
    SELECT a AS feeder, a AS other FROM links
    UNION SELECT feeder, b FROM reached JOIN links ON a = other WHERE b <> ''
)
SELECT feeder, min(other) AS group_feeder, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE a = feeder AND b NOT IN ('', a)) AS neighbours
FROM reached
GROUP BY feeder
