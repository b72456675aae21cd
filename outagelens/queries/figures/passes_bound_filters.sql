(chosen.circle IS NULL OR 'circle' NOT IN bound OR chosen.circle = outage.circle)
AND (chosen.division IS NULL OR 'division' NOT IN bound OR chosen.division = outage.division)
AND (chosen.isolation_type IS NULL OR 'isolation_type' NOT IN bound
     OR chosen.isolation_type = outage.isolation_type)
