-- uses: placed_interruptions
SELECT *, (row_number() OVER worst_first)::INT AS rank,
    sum(consumer_minutes) OVER worst_first
        / nullif(sum(consumer_minutes) OVER (PARTITION BY circle), 0) AS cumulative_share
FROM (
    SELECT circle, cause, count(*) AS trips, sum(people * duration_min) AS consumer_minutes
    FROM placed_interruptions
    GROUP BY ALL
)
WINDOW worst_first AS (PARTITION BY circle ORDER BY consumer_minutes DESC, cause)
