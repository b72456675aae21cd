-- uses: labelled_outages
SELECT circle, ${eight_figures}
FROM labelled_outages
GROUP BY circle
