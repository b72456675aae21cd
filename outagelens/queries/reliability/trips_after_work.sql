-- uses: returned_permits, prepare_trips
SELECT t.source_file, t.source_row, p.source_file AS permit_file, p.source_row AS permit_row,
    p.end_ts AS returned_at, (epoch_us(t.event_ts) - epoch_us(p.end_ts)) / 3.6e9 AS hours_since
FROM prepare_trips t
LEFT JOIN returned_permits p ON p.feeder = t.feeder AND p.feeder <> '' AND p.end_ts <= t.event_ts
QUALIFY row_number() OVER (
    PARTITION BY t.source_file, t.source_row
    ORDER BY p.end_ts DESC, p.source_file DESC, p.source_row DESC
) = 1
