-- uses: labelled_outages
SELECT circle, division, today AS report_date,
    count(*) FILTER (report = 'permit' AND age = 0) AS permits,
    count(*) FILTER (report = 'trip' AND age = 0) AS trips,
    count(*) FILTER (report = 'permit' AND age BETWEEN 0 AND 6) AS permits_7d,
    count(*) FILTER (report = 'trip' AND age BETWEEN 0 AND 6) AS trips_7d,
    trips_7d / nullif(count(*) FILTER (report = 'trip' AND age BETWEEN 7 AND 13), 0) - 1
        AS trips_change
FROM (
    SELECT circle, division, report, today, today - report_date AS age
    FROM labelled_outages, (SELECT DISTINCT report_date AS today FROM labelled_outages)
)
GROUP BY circle, division, today
