-- uses: measure_cells, archive_numbers
SELECT text, coalesce(number, 0) AS value, number IS NOT NULL AS has_number, count(*) AS n
FROM measure_cells LEFT JOIN archive_numbers USING (text)
WHERE text IS NOT NULL
GROUP BY ALL
