-- uses: labelled_outages
WITH cells AS (
    SELECT *, cell SIMILAR TO ' *[0-9]{1,3}(,[0-9]{2,3}){0,4},[0-9]{3} *' AS grouped
    FROM (
        SELECT 'permit' AS report, source_file, source_row, no_of_cons_affected AS cell
        FROM permit_rows
        UNION ALL SELECT 'trip', source_file, source_row, total_connected_consumers FROM trip_rows
    )
)
SELECT circle, count(*) FILTER (grouped) AS grouped_rows, sum(consumers) AS shown,
    sum(if(grouped, try_cast(replace(cell, ',', '') AS DOUBLE), consumers)) AS corrected
FROM labelled_outages JOIN cells USING (report, source_file, source_row)
WHERE is_live
GROUP BY circle
