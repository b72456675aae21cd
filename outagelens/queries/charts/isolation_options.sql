-- uses: prepare_permits
SELECT DISTINCT isolation_type FROM prepare_permits WHERE isolation_type <> ''
