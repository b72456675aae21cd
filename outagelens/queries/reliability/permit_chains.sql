WITH RECURSIVE permits AS (
    SELECT record_no, last(previous_record_no ORDER BY source_file, source_row) AS parent
    FROM permit_rows WHERE record_no <> ''
    GROUP BY record_no
), descended AS (
    SELECT record_no, record_no AS root_record_no, 0::BIGINT AS depth
    FROM permits WHERE parent IS NULL OR parent NOT IN (SELECT record_no FROM permits)
    UNION ALL
    SELECT permits.record_no, root_record_no, depth + 1
    FROM descended JOIN permits ON parent = descended.record_no
)
SELECT record_no, root_record_no, depth, depth IS NULL AS loops
FROM permits LEFT JOIN descended USING (record_no)
