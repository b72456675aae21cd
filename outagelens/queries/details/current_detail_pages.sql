-- uses: current_rows, shown_columns
WITH listed AS (
    SELECT view_id, feed_id, report_date, report, source_row, search_text, list_transform(
        CASE WHEN view_name IN ('trip_all', 'trip_live') THEN list_append(
            list_transform(own_file.places, lambda i: cells[i]),
            regexp_replace(((epoch_us(end_ts) - epoch_us(event_ts)) / 1e6 / 60)::TEXT, '\.0$', '')
        )[:12] ELSE list_transform(permit_file.places, lambda i: CASE
            WHEN report = 'permit' THEN cells[i]
            WHEN permit_file.headers[i] IS NOT NULL
            THEN cells[list_position(own_file.headers, permit_file.headers[i])]
        END) END,
        lambda text: coalesce(text, '')
    ) AS texts
    FROM saved_views chosen
    JOIN current_rows outage ON ${passes_bound_filters}
    JOIN sheet_rows USING (file_id, source_row)
    JOIN shown_columns own_file USING (file_id)
    JOIN shown_columns permit_file ON permit_file.file_id = permit_file_id
    WHERE view_name = 'ptw_all' AND report = 'permit'
        OR view_name = 'ptw_live' AND report = 'permit' AND is_live
        OR view_name = 'trip_all' AND report = 'trip'
        OR view_name = 'trip_live' AND report = 'trip' AND is_live
        OR view_name IN ('consumers', 'mw') AND is_live
)
SELECT view_id, feed_id, report_date,
    (row_number() OVER (page ORDER BY report, source_row))::INT AS position,
    report, source_row, texts AS cells, count(*) OVER page AS total
FROM listed
WHERE coalesce(search_text, '') = ''
    OR list_bool_or(list_transform(texts, lambda text: contains(lower(text), lower(search_text))))
WINDOW page AS (PARTITION BY view_id, feed_id, report_date)
