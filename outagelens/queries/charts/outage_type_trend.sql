-- uses: prepare_permits
SELECT outage_type, hour, count(*) AS n FROM prepare_permits WHERE outage_type <> '' GROUP BY ALL
