-- Raw permit rows with their date and time cells joined, unless one is blank.
SELECT *, CASE WHEN trim(day_text, ' ') <> '' AND trim(ptw_issued_time, ' ') <> ''
               THEN day_text || ' ' || ptw_issued_time END AS issue_text
FROM (SELECT *, regexp_replace(ptw_issued_date, ' 00:00:00$', '') AS day_text FROM permit_rows)
