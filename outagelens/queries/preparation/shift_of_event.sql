CASE WHEN strftime(event_ts, '%H:%M') BETWEEN '07:00' AND '14:30' THEN 'A'
     WHEN strftime(event_ts, '%H:%M') BETWEEN '14:31' AND '22:00' THEN 'B'
     WHEN event_ts IS NOT NULL THEN 'C' END
