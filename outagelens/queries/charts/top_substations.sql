-- uses: labelled_outages
SELECT (row_number() OVER (ORDER BY count(*) DESC, min((source_file, source_row))))::INT AS rank,
    substation, count(*) AS n
FROM labelled_outages
WHERE report = 'permit'
GROUP BY substation
QUALIFY rank <= 10
