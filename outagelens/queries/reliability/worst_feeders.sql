-- uses: labelled_outages
SELECT circle, division,
    (row_number() OVER (PARTITION BY circle, division ORDER BY trips DESC, feeder))::INT AS rank,
    feeder, trips, hours / nullif(trips - 1, 0) AS mean_gap_hours
FROM (
    SELECT circle, division, feeder, count(DISTINCT event_ts) AS trips,
        (epoch_us(max(event_ts)) - epoch_us(min(event_ts))) / 3.6e9 AS hours
    FROM labelled_outages
    WHERE report = 'trip' AND feeder <> ''
    GROUP BY ALL
)
QUALIFY rank <= 10
