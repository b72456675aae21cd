-- uses: outages
SELECT ${listed_columns}
FROM outages outage LEFT JOIN (
    SELECT circle AS chosen FROM prepare_permits WHERE circle IS NOT NULL
    GROUP BY circle ORDER BY count(*) DESC, circle LIMIT 1
) ON true
WHERE chosen IS NULL OR chosen = circle
