-- uses: returned_permits, prepare_trips
SELECT t.source_file, t.source_row, t.substation, count(*) AS permits,
    count(*) FILTER (p.feeder = t.feeder AND t.feeder <> '') AS same_feeder,
    min(p.event_ts) AS earliest_issue
FROM prepare_trips t
JOIN returned_permits p
    ON p.substation = t.substation AND p.event_ts <= t.event_ts AND t.event_ts < p.end_ts
WHERE t.substation <> ''
GROUP BY ALL
