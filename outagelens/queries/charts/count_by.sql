-- uses: outages
SELECT report, dimension, coalesce(nullif(cell, ''), 'Unknown') AS label, count(*) AS n
FROM outages UNPIVOT INCLUDE NULLS (cell FOR dimension IN (
    circle, division, substation, feeder, isolation_type, status, shift, outage_type
))
WHERE report = 'permit' OR dimension <> 'outage_type'
GROUP BY ALL
