-- uses: labelled_outages
SELECT date_trunc('hour', event_ts) AS hour_start, outage_type,
    count(*) AS permits, count(*) FILTER (is_live) AS live_permits
FROM labelled_outages
WHERE report = 'permit'
GROUP BY ALL
