-- uses: current_rows
SELECT view_id, ${eight_figures}
FROM saved_views chosen LEFT JOIN current_rows outage ON ${passes_bound_filters}
GROUP BY view_id
