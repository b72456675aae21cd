-- The places, from 1, of the columns that each file's detail table shows.
SELECT file_id, headers, list_filter(
    range(1, coalesce(len(headers), 0) + 1),
    lambda i: coalesce(headers[i], '') NOT IN (
        'shift', 'hour', 'datetime', 'start_dt', 'end_dt', 'duration_min'
    )
)[:12] AS places
FROM report_files
