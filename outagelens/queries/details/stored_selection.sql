-- uses: apply_selection
SELECT * FROM apply_selection
