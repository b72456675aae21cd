-- uses: labelled_outages
SELECT outage_type, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM labelled_outages
WHERE report = 'permit'
GROUP BY outage_type
