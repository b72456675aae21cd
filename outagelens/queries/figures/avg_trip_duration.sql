-- uses: kpi_summary
SELECT avg_duration_min FROM kpi_summary
