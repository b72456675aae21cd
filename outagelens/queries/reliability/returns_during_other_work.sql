-- uses: prepare_permits, returned_permits
WITH last_listed AS (
    FROM prepare_permits
    LEFT JOIN (SELECT source_file, source_row, end_ts FROM returned_permits)
        USING (source_file, source_row)
    QUALIFY coalesce(record_no, '') = '' OR 1 = row_number() OVER (
        PARTITION BY record_no ORDER BY report_date DESC, source_file DESC, source_row DESC)
), issued AS (
    FROM last_listed
    WHERE feeder <> '' AND NOT regexp_full_match(upper(coalesce(status, '')),
        '[\s\x0B\pZ\x{FEFF}]*(NOT ISSUED|CANCELLED)[\s\x0B\pZ\x{FEFF}]*')
)
SELECT p.source_file, p.source_row, p.record_no, p.feeder, p.end_ts AS returned_at,
    count(*) AS still_in_force
FROM issued p
JOIN issued other
    ON other.feeder = p.feeder AND other.event_ts <= p.end_ts
WHERE NOT p.is_live AND p.end_ts > p.event_ts AND (other.is_live OR p.end_ts < other.end_ts)
GROUP BY ALL
