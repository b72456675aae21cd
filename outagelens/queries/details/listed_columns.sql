report, source_file, source_row, record_no,
outage.circle, outage.division, outage.isolation_type, status, event_ts
