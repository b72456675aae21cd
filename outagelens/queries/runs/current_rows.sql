-- uses: run_rows, bindings
SELECT run_rows.*, coalesce(bound, []) AS bound
FROM run_rows
LEFT JOIN (
    SELECT file_id, list(role) AS bound FROM bindings WHERE position IS NOT NULL GROUP BY ALL
) USING (file_id)
WHERE is_current
