-- uses: bindings
SELECT file_id, role, position, header FROM bindings WHERE fixed IS NULL
