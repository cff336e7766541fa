-- The master rows whose name is too long.
-- uses: master_rows
SELECT table_name, row_id, length(name)::INTEGER AS name_length, declared_length
FROM master_rows
WHERE length(name) > declared_length
