-- uses: labelled_outages
SELECT date_trunc('week', event_ts)::DATE AS week_start, circle, division,
    count(*) AS trips, sum(consumers) AS consumers_interrupted,
    sum(consumers * duration_min) AS consumer_minutes,
    sum(load_mw * duration_min / 60) AS energy_mwh,
    CASE WHEN consumers_interrupted > 0 THEN consumer_minutes / consumers_interrupted END
        AS minutes_per_consumer
FROM labelled_outages
WHERE duration_min > 0
GROUP BY week_start, ROLLUP (circle, division)
