-- uses: prepare_permits
WITH entries (filter_name, circle, division, value) AS (
    SELECT 'circle', NULL, NULL, circle FROM prepare_permits WHERE circle IS NOT NULL
    UNION SELECT 'division', unnest([NULL, circle]), NULL, division
    FROM prepare_permits WHERE division <> ''
    UNION SELECT 'isolation_type', unnest([NULL, circle]), NULL, isolation_type
    FROM prepare_permits WHERE isolation_type <> ''
    UNION SELECT 'isolation_type', unnest([NULL, circle]), division, isolation_type
    FROM prepare_permits WHERE isolation_type <> '' AND division <> ''
)
SELECT *,
    (row_number() OVER (PARTITION BY filter_name, circle, division ORDER BY value))::INT AS position
FROM entries
