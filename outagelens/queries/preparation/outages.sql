-- uses: prepare_permits, prepare_trips
SELECT 'permit' AS report, * FROM prepare_permits
UNION ALL BY NAME
SELECT 'trip' AS report, * FROM prepare_trips
