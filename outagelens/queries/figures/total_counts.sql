-- uses: kpi_summary
SELECT total_permits, total_trips FROM kpi_summary
