-- uses: bindings
SELECT file_id, role, method, position, header FROM bindings WHERE fixed IS NOT NULL
