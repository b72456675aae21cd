-- uses: labelled_outages
SELECT report_date, report, circle,
    CASE WHEN age >= 24 THEN 'over_24h' WHEN age >= 4 THEN '4h_to_24h'
         WHEN age >= 1 THEN '1h_to_4h' WHEN age >= 0 THEN 'under_1h' ELSE 'future' END AS age_band,
    count(*) AS n, sum(consumers) AS consumers, min(event_ts) AS oldest_ts
FROM (
    SELECT *, (epoch_us((report_date + 1)::TIMESTAMP) - epoch_us(event_ts)) / 3.6e9 AS age
    FROM labelled_outages
    WHERE is_live
)
GROUP BY ALL
