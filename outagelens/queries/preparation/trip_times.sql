WITH texts AS (
    SELECT unnest([interruption_start_time, interruption_end_time]) AS text FROM trip_rows
)
${time_grammar}
