-- uses: kpi_summary
SELECT load_loss_mw FROM kpi_summary
