-- uses: reachable_selections, outages
SELECT chosen.circle, chosen.division, chosen.isolation_type, ${eight_figures}
FROM reachable_selections chosen LEFT JOIN outages outage ON ${passes_filters}
GROUP BY chosen.circle, chosen.division, chosen.isolation_type
