-- uses: outages
SELECT report, source_file, source_row, event_ts, shift FROM outages
