-- uses: interruptions
WITH weeks AS (
    SELECT DISTINCT date_trunc('week', event_ts)::DATE AS week_start FROM interruptions
), entries AS (
    FROM feeder_register
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY feeder_name, valid_from)
), mentions AS (
    SELECT feeder, named, count(named) AS n, max(people) AS most
    FROM (
        SELECT *, nullif(nullif(upper(trim(circle, ' ')), ''), 'UNKNOWN') AS named
        FROM interruptions
    )
    WHERE feeder NOT IN (SELECT feeder_name FROM feeder_register)
    GROUP BY feeder, named
)
SELECT feeder_name AS feeder, week_start,
    upper(trim(coalesce(arg_max(circle_name, valid_from) FILTER (valid_from <= week_start),
        arg_min(circle_name, valid_from)), ' ')) AS circle,
    coalesce(arg_max(consumers_served, valid_from) FILTER (valid_from <= week_start),
        arg_min(consumers_served, valid_from), 0)::DOUBLE AS served
FROM entries, weeks
GROUP BY feeder_name, week_start
UNION ALL
SELECT feeder, week_start, coalesce(first(named ORDER BY n DESC, named DESC), 'Unknown'), max(most)
FROM mentions, weeks
GROUP BY feeder, week_start
