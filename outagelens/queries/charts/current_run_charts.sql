-- uses: run_rows, bindings
WITH cells AS (
    SELECT feed_id, report_date, file_id, source_row, hour,
        unnest(['outage_type', 'substation', 'division']) AS role,
        unnest([outage_type, substation, division]) AS cell
    FROM run_rows
    WHERE is_current AND report = 'permit'
), counted AS (
    SELECT feed_id, report_date, role, coalesce(nullif(cell, ''), 'Unknown') AS label,
        count(*) AS n, min(source_row) AS first_row
    FROM cells JOIN bindings USING (file_id, role)
    WHERE position IS NOT NULL
    GROUP BY ALL
)
SELECT feed_id, report_date, 'hourly_trend' AS chart, '' AS label, hour AS x, count(*) AS n
FROM cells WHERE role = 'outage_type' AND hour IS NOT NULL GROUP BY feed_id, report_date, hour
UNION ALL
SELECT feed_id, report_date, 'outage_type_trend', cell, hour, count(*)
FROM cells WHERE role = 'outage_type' AND hour IS NOT NULL AND cell <> ''
GROUP BY feed_id, report_date, cell, hour
UNION ALL
SELECT feed_id, report_date, 'outage_type_distribution', label, 0, n
FROM counted WHERE role = 'outage_type'
UNION ALL
SELECT feed_id, report_date, 'top_' || role || 's', label, (row_number() OVER (
    PARTITION BY feed_id, report_date, role ORDER BY n DESC, first_row
))::INT AS rank, n
FROM counted WHERE role <> 'outage_type'
QUALIFY rank <= if(role = 'division', 5, 10)
