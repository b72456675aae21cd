-- uses: bindings
SELECT
    file_id, feed_id, report, previous_file_id,
    list_sort(list_filter(list_distinct(headers), lambda h: NOT list_contains(old, h))) AS added,
    list_sort(list_filter(list_distinct(old), lambda h: NOT list_contains(headers, h))) AS removed,
    coalesce((
        SELECT list(role ORDER BY role)
        FROM bindings now JOIN bindings was USING (role)
        WHERE now.file_id = f.file_id AND was.file_id = f.previous_file_id
            AND now.header IS DISTINCT FROM was.header
    ), []) AS rebound_roles
FROM (
    SELECT *, lag(file_id) OVER in_order AS previous_file_id, lag(headers) OVER in_order AS old
    FROM report_files
    WHERE headers IS NOT NULL AND report IN ('permit', 'trip')
    WINDOW in_order AS (PARTITION BY feed_id, report ORDER BY report_date, run_id, file_id)
) f
WHERE previous_file_id IS NOT NULL AND headers IS DISTINCT FROM old
