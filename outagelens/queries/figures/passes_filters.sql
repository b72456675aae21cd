(chosen.circle IS NULL OR chosen.circle = outage.circle)
AND (chosen.division IS NULL OR chosen.division = outage.division)
AND (chosen.isolation_type IS NULL OR chosen.isolation_type = outage.isolation_type)
