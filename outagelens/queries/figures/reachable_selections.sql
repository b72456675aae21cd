-- uses: filter_options
WITH circles AS (
    SELECT value AS circle FROM filter_options WHERE filter_name = 'circle' UNION SELECT NULL
), choices AS (
    SELECT filter_name, circle, value FROM filter_options WHERE division IS NULL
    UNION SELECT unnest(['division', 'isolation_type']), circle, NULL FROM circles
)
SELECT d.circle, d.value AS division, i.value AS isolation_type
FROM choices d JOIN choices i ON d.circle IS NOT DISTINCT FROM i.circle
WHERE d.filter_name = 'division' AND i.filter_name = 'isolation_type'
