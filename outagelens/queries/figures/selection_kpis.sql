-- uses: outages
SELECT view_id, ${eight_figures}
FROM saved_views chosen LEFT JOIN outages outage ON ${passes_filters}
GROUP BY view_id
