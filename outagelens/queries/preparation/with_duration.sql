-- uses: prepare_trips
SELECT source_file, source_row, event_ts, end_ts, duration_min FROM prepare_trips
