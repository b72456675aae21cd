-- uses: prepare_permits
SELECT hour, count(*) AS n FROM prepare_permits GROUP BY hour
