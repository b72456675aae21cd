-- uses: measure_cells
WITH texts AS (FROM measure_cells)
${number_grammar}
