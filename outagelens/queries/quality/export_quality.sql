-- uses: outages, archive_numbers
WITH raw AS (
    SELECT 'permit' AS report, *, no_of_cons_affected AS people FROM permit_rows
    UNION ALL BY NAME
    SELECT 'trip' AS report, *, total_connected_consumers AS people FROM trip_rows
), different AS (
    SELECT report, source_file, count(*) AS n
    FROM (SELECT DISTINCT * EXCLUDE (source_row) FROM raw)
    GROUP BY ALL
)
SELECT
    report, source_file, count(*) AS n_rows,
    count(*) FILTER (coalesce(circle_name, '') = '' OR coalesce(division_name, '') = '')
        AS blank_place,
    count(*) - count(heads.number) AS no_consumers,
    count(*) - count(power.number) AS no_load,
    count(*) - max(different.n) AS repeated,
    count(*) - count(event_ts) AS undated,
    count(*) FILTER (event_ts::DATE <> raw.report_date) AS other_day,
    count(*) FILTER (duration_min < 0) AS ends_before_start
FROM raw
JOIN different USING (report, source_file)
LEFT JOIN outages USING (report, source_file, source_row)
LEFT JOIN archive_numbers heads ON heads.text = raw.people
LEFT JOIN archive_numbers power ON power.text = raw.load_mw
GROUP BY report, source_file
