-- uses: outages, labelled_outages
WITH options AS (
    SELECT report_date, circle, NULL, NULL FROM prepare_permits WHERE circle IS NOT NULL
    UNION SELECT report_date, unnest([NULL, circle]), division, NULL
    FROM prepare_permits WHERE division <> ''
    UNION SELECT report_date, unnest([NULL, circle]), NULL, isolation_type
    FROM prepare_permits WHERE isolation_type <> ''
    UNION SELECT report_date, unnest([NULL, circle]), division, isolation_type
    FROM prepare_permits WHERE isolation_type <> '' AND division <> ''
), days AS (
    SELECT report_date FROM permit_rows UNION SELECT report_date FROM trip_rows
), sizes (report_date, dataset, n_rows) AS (
    SELECT report_date, report || 's', count(*) FROM outages GROUP BY ALL
    UNION ALL SELECT report_date, 'kpi_summary', 1 FROM days
    UNION ALL SELECT report_date, 'filter_options', count(*) FROM options GROUP BY report_date
    UNION ALL SELECT report_date, 'outage_type_trend', count(DISTINCT (outage_type, hour))
    FROM prepare_permits WHERE outage_type <> '' GROUP BY report_date
    UNION ALL SELECT
        report_date,
        unnest(['hourly_trend', 'outage_type_distribution', 'top_substations', 'top_divisions']),
        unnest([
            count(DISTINCT hour), count(DISTINCT outage_type),
            least(count(DISTINCT substation), 10), least(count(DISTINCT division), 5)
        ])
    FROM labelled_outages WHERE report = 'permit' GROUP BY report_date
)
SELECT report_date, dataset, coalesce(n_rows, 0) AS n_rows, TIMESTAMP '2024-04-15 00:05:00' AS as_of
FROM (
    SELECT report_date, unnest([
        'permits', 'trips', 'kpi_summary', 'filter_options', 'hourly_trend', 'outage_type_trend',
        'outage_type_distribution', 'top_substations', 'top_divisions'
    ]) AS dataset
    FROM days
)
LEFT JOIN sizes USING (report_date, dataset)
