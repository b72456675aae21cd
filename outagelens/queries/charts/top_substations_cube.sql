-- uses: reachable_selections, prepare_permits
SELECT circle, division, isolation_type,
    (row_number() OVER (
        PARTITION BY circle, division, isolation_type ORDER BY n DESC, first_seen
    ))::INT AS rank,
    substation, n
FROM (
    SELECT chosen.*, coalesce(nullif(substation, ''), 'Unknown') AS substation,
        count(*) AS n, min((source_file, source_row)) AS first_seen
    FROM reachable_selections chosen JOIN prepare_permits outage ON ${passes_filters}
    GROUP BY ALL
)
QUALIFY rank <= 10
