-- uses: labelled_outages
SELECT event_ts::DATE - (hour < 7)::INT AS shift_date, shift, circle, ${eight_figures}
FROM labelled_outages
GROUP BY shift_date, shift, circle
