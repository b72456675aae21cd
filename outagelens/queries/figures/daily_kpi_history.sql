-- uses: labelled_outages
SELECT event_ts::DATE AS event_date, circle, ${eight_figures},
    count(*) FILTER (report_date > event_ts::DATE) AS late_rows
FROM labelled_outages
GROUP BY event_date, circle
