WITH rules (report, role, pattern, fixed) AS (
    VALUES
        ('permit', 'circle', 'CIRCLE', NULL),
        ('permit', 'division', 'DIVISION', NULL),
        ('permit', 'status', 'STATUS', NULL),
        ('permit', 'load_mw', 'MW|LOAD|DEMAND', NULL),
        ('permit', 'issued_date', 'PTW ISSUED DATE', NULL),
        ('permit', 'issued_time', 'PTW ISSUED TIME', NULL),
        ('permit', 'substation', 'GSS|PSS NAME', NULL),
        ('permit', 'outage_type', 'OUTAGE TYPE', NULL),
        ('permit', 'isolation_type', 'ISOLATION', 31),
        ('permit', 'consumers', 'NO OF CONS|CONSUMER|CUSTOMER|AFFECTED', 32),
        ('trip', 'circle', 'CIRCLE', NULL),
        ('trip', 'division', 'DIVISION', NULL),
        ('trip', 'status', 'STATUS', NULL),
        ('trip', 'load_mw', 'MW|LOAD|DEMAND', NULL),
        ('trip', 'start_text', 'START TIME', NULL),
        ('trip', 'end_text', 'END TIME|RESTORATION TIME|RECOVERY TIME', NULL),
        ('trip', 'isolation_type', 'ISOLATION', NULL),
        ('trip', 'consumers', 'TOTAL CONNECTED|CONSUMER|CUSTOMER|AFFECTED', 31)
)
SELECT
    file_id, role, fixed,
    CASE WHEN len(headers) > fixed THEN fixed ELSE list_position(
        list_transform(headers, lambda h: regexp_matches(upper(h), pattern)), true
    ) - 1 END AS position,
    CASE WHEN len(headers) > fixed THEN 'position'
         WHEN position IS NOT NULL THEN 'keyword'
         ELSE 'unbound' END AS method,
    headers[position + 1] AS header
FROM report_files JOIN rules USING (report)
WHERE headers IS NOT NULL
