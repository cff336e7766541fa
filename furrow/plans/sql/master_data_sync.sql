-- What two passes insert into and reject from each master table.
-- uses: master_rows
SELECT table_name,
       count(row_id) FILTER (fits AND is_settled) AS first_inserted,
       count(row_id) FILTER (fits AND is_settled IS NOT TRUE) AS second_inserted,
       count(row_id) FILTER (NOT fits) AS rejected,
       count(row_id) FILTER (fits) AS target_rows
FROM (SELECT unnest([
    'agent_types', 'agro_organizations', 'agrotechnical_operation_groups', 'crops',
    'measurement_units', 'production_types', 'seasons', 'varieties', 'agents',
    'agrotechnical_operations', 'meteo_locations', 'farm_fields', 'field_tasks'
]) AS table_name)
LEFT JOIN (SELECT *, coalesce(length(name) <= declared_length, true) AS fits FROM master_rows)
    USING (table_name)
GROUP BY table_name
