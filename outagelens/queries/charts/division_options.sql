-- uses: prepare_permits
SELECT DISTINCT division FROM prepare_permits WHERE division <> ''
