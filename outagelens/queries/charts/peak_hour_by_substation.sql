-- uses: labelled_outages
SELECT substation, (sum(n) OVER (PARTITION BY substation))::BIGINT AS permits, hour, n,
    printf('%02d:00 (%d)', hour, n) AS peak_hour
FROM (
    SELECT substation, hour, count(*) AS n
    FROM labelled_outages WHERE report = 'permit' GROUP BY ALL
)
QUALIFY row_number() OVER (PARTITION BY substation ORDER BY n DESC, hour) = 1
