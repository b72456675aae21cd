-- uses: outages
SELECT * REPLACE (
    coalesce(nullif(circle, ''), 'Unknown') AS circle,
    coalesce(nullif(division, ''), 'Unknown') AS division,
    coalesce(nullif(substation, ''), 'Unknown') AS substation,
    coalesce(nullif(outage_type, ''), 'Unknown') AS outage_type
)
FROM outages
