-- uses: labelled_outages
WITH lasting AS (FROM labelled_outages WHERE end_ts > event_ts)
SELECT moment.circle, count(*) AS peak_trips, peak_at, sum(consumers) AS consumers_at_peak
FROM (SELECT DISTINCT circle, event_ts AS peak_at FROM lasting) moment
JOIN lasting ON lasting.circle = moment.circle AND event_ts <= peak_at AND peak_at < end_ts
GROUP BY moment.circle, peak_at
QUALIFY row_number() OVER (PARTITION BY moment.circle ORDER BY count(*) DESC, peak_at) = 1
