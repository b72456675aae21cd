-- uses: outages
SELECT ${listed_columns}
FROM outages outage LEFT JOIN (
    SELECT division AS chosen FROM prepare_permits WHERE division IS NOT NULL
    GROUP BY division ORDER BY count(*) DESC, division LIMIT 1
) ON true
WHERE chosen IS NULL OR chosen = division
