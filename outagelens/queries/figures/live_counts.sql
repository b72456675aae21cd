-- uses: kpi_summary
SELECT live_permits, live_trips FROM kpi_summary
