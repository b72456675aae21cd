-- uses: interruptions, feeders_by_week
SELECT f.circle, f.week_start, i.cause, i.people, i.duration_min
FROM interruptions i
JOIN feeders_by_week f ON f.feeder = i.feeder AND f.week_start = date_trunc('week', i.event_ts)
