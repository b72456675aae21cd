-- uses: placed_interruptions, feeders_by_week
SELECT circle, week_start, consumers_served,
    sum(if(duration_min > 5, people, 0)) / nullif(consumers_served, 0) AS saifi,
    sum(if(duration_min > 5, people * duration_min, 0)) / nullif(consumers_served, 0) AS saidi_min,
    saidi_min / nullif(saifi, 0) AS caidi_min,
    sum(if(duration_min <= 5, people, 0)) / nullif(consumers_served, 0) AS maifi
FROM placed_interruptions
JOIN (SELECT circle, week_start, sum(served) AS consumers_served FROM feeders_by_week GROUP BY ALL)
    USING (circle, week_start)
GROUP BY circle, week_start, consumers_served
