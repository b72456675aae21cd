-- uses: labelled_outages
SELECT circle, feeder, event_ts, duration_min, coalesce(nullif(cause, ''), 'Unknown') AS cause,
    greatest(0, if(
        total_connected_consumers SIMILAR TO ' *[0-9]{1,3}(,[0-9]{2,3}){0,4},[0-9]{3} *',
        try_cast(replace(total_connected_consumers, ',', '') AS DOUBLE),
        consumers
    )) AS people
FROM labelled_outages o JOIN trip_rows USING (source_file, source_row)
WHERE report = 'trip' AND feeder <> '' AND duration_min > 0
QUALIFY row_number() OVER (
    PARTITION BY feeder, event_ts ORDER BY o.report_date DESC, source_file DESC, source_row DESC
) = 1
