-- uses: trip_times, archive_numbers
SELECT
    source_file, source_row, report_date, record_no,
    circle_name AS circle, division_name AS division,
    gss_pss_name AS substation, feeder_name AS feeder,
    isolation_type, status,
    'LIVE' IS NOT DISTINCT FROM ${plain_status} AS is_live,
    coalesce(people.number, 0) AS consumers,
    coalesce(power.number, 0) AS load_mw,
    began.ts AS event_ts,
    ended.ts AS end_ts,
    (epoch_us(end_ts) - epoch_us(event_ts)) / 6e7 AS duration_min,
    ${shift_of_event} AS shift,
    hour(event_ts)::INT AS hour
FROM trip_rows raw
JOIN trip_times began ON began.text = raw.interruption_start_time
LEFT JOIN trip_times ended ON ended.text = raw.interruption_end_time
LEFT JOIN archive_numbers people ON people.text = raw.total_connected_consumers
LEFT JOIN archive_numbers power ON power.text = raw.load_mw
