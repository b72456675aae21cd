-- uses: kpi_summary
SELECT consumers_affected FROM kpi_summary
