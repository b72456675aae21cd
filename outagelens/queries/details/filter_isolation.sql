-- uses: outages
SELECT ${listed_columns}
FROM outages outage LEFT JOIN (
    SELECT isolation_type AS chosen FROM prepare_permits WHERE isolation_type IS NOT NULL
    GROUP BY isolation_type ORDER BY count(*) DESC, isolation_type LIMIT 1
) ON true
WHERE chosen IS NULL OR chosen = isolation_type
