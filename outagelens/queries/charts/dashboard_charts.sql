-- uses: prepare_permits
WITH selected AS (
    SELECT view_id, outage.*
    FROM saved_views chosen JOIN prepare_permits outage ON ${passes_filters}
), ranked AS (
    SELECT view_id, chart, label, count(*) AS n, (row_number() OVER (
        PARTITION BY view_id, chart ORDER BY count(*) DESC, min((source_file, source_row))
    ))::INT AS x
    FROM (
        SELECT *, unnest(['top_substations', 'top_divisions']) AS chart,
            coalesce(nullif(unnest([substation, division]), ''), 'Unknown') AS label
        FROM selected
    )
    GROUP BY view_id, chart, label
)
SELECT view_id, 'hourly_trend' AS chart, '' AS label, hour AS x, count(*) AS n
FROM selected GROUP BY view_id, hour
UNION ALL
SELECT view_id, 'outage_type_trend', outage_type, hour, count(*)
FROM selected WHERE outage_type <> '' GROUP BY view_id, outage_type, hour
UNION ALL
SELECT view_id, 'outage_type_distribution', coalesce(nullif(outage_type, ''), 'Unknown') AS label,
    0, count(*)
FROM selected GROUP BY view_id, label
UNION ALL
SELECT view_id, chart, label, x, n FROM ranked WHERE x <= if(chart = 'top_divisions', 5, 10)
