-- uses: outages
SELECT ${listed_columns}
FROM outages outage LEFT JOIN (
    SELECT circle, division, isolation_type FROM prepare_permits
    WHERE circle IS NOT NULL AND division IS NOT NULL AND isolation_type IS NOT NULL
    GROUP BY 1, 2, 3 ORDER BY count(*) DESC, 1, 2, 3 LIMIT 1
) chosen ON true
WHERE ${passes_filters}
