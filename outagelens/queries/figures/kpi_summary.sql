-- uses: outages
SELECT ${eight_figures}
FROM outages
