-- uses: bindings
WITH by_role AS (
    SELECT
        file_id, source_row, report, cells[1] AS record_no,
        cells[place['circle']] AS circle, cells[place['division']] AS division,
        cells[place['substation']] AS substation, cells[place['outage_type']] AS outage_type,
        cells[place['isolation_type']] AS isolation_type, cells[place['status']] AS status,
        cells[place['consumers']] AS consumers_text, cells[place['load_mw']] AS load_text,
        regexp_replace(cells[place['issued_date']], ' 00:00:00$', '') AS day_text,
        cells[place['issued_time']] AS time_text,
        CASE WHEN report = 'trip' THEN cells[place['start_text']]
             WHEN trim(day_text, ' ') <> '' AND trim(time_text, ' ') <> ''
             THEN day_text || ' ' || time_text END AS start_text,
        cells[place['end_text']] AS end_text,
        coalesce(place['start_text'], place['issued_date'] + place['issued_time'])
            IS NOT NULL AS timed
    FROM sheet_rows
    JOIN report_files USING (file_id)
    LEFT JOIN (
        SELECT file_id, map(list(role), list(position + 1)) AS place FROM bindings GROUP BY file_id
    ) USING (file_id)
    WHERE report IN ('permit', 'trip')
), times AS (
    WITH texts AS (SELECT unnest([start_text, end_text]) AS text FROM by_role)
    ${time_grammar}
), numbers AS (
    WITH texts AS (SELECT unnest([consumers_text, load_text]) AS text FROM by_role)
    ${number_grammar}
)
SELECT
    file_id, source_row, report, record_no,
    circle, division, substation, outage_type, isolation_type, status,
    if(report = 'permit', 'ISSUED', 'LIVE') IS NOT DISTINCT FROM ${plain_status} AS is_live,
    coalesce(people.number, 0) AS consumers,
    coalesce(power.number, 0) AS load_mw,
    began.ts AS event_ts,
    CASE WHEN timed THEN ended.ts END AS end_ts,
    (epoch_us(end_ts) - epoch_us(event_ts)) / 6e7 AS duration_min,
    ${shift_of_event} AS shift,
    hour(event_ts)::INT AS hour
FROM by_role
LEFT JOIN times began ON began.text = start_text
LEFT JOIN times ended ON ended.text = end_text
LEFT JOIN numbers people ON people.text = consumers_text
LEFT JOIN numbers power ON power.text = load_text
WHERE began.ts IS NOT NULL OR NOT timed
