-- uses: labelled_outages
SELECT circle, hour_start, count(*) AS trips, sum(micros) / 6e7 AS outage_minutes,
    sum(load_mw * micros / 3.6e9) AS energy_mwh
FROM (
    SELECT *, epoch_us(least(end_ts, hour_start + INTERVAL 1 HOUR))
        - epoch_us(greatest(event_ts, hour_start)) AS micros
    FROM (
        SELECT *, unnest(range(date_trunc('hour', event_ts), end_ts, INTERVAL 1 HOUR)) AS hour_start
        FROM labelled_outages
        WHERE end_ts > event_ts
    )
)
GROUP BY circle, hour_start
