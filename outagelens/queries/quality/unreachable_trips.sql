-- uses: prepare_permits, prepare_trips
SELECT circle, division, reason, count(*) AS trips, count(*) FILTER (is_live) AS live_trips,
    coalesce(sum(consumers) FILTER (is_live), 0) AS consumers_affected
FROM (
    SELECT *, CASE
        WHEN circle IS NULL THEN 'no_circle'
        WHEN NOT EXISTS (FROM prepare_permits p WHERE p.circle = t.circle) THEN 'circle_not_offered'
        WHEN coalesce(division, '') = '' THEN 'no_division'
        WHEN NOT EXISTS (
            FROM prepare_permits p WHERE p.circle = t.circle AND p.division = t.division
        ) THEN 'division_not_offered'
    END AS reason
    FROM prepare_trips t
)
WHERE reason IS NOT NULL
GROUP BY circle, division, reason
