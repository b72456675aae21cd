-- uses: prepare_permits
SELECT DISTINCT circle FROM prepare_permits WHERE circle IS NOT NULL
