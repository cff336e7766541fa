-- The rows of the thirteen master tables, and whether the first pass of a new copy sees them.
SELECT list_name AS table_name, entry_id AS row_id, entry_name AS name, true AS is_settled, CASE
    WHEN list_name IN ('agro_organizations', 'crops', 'varieties') THEN 100
    WHEN list_name IN ('agent_types', 'production_types') THEN 50
    WHEN list_name IN ('agrotechnical_operation_groups', 'seasons') THEN 25
    WHEN list_name = 'measurement_units' THEN 10
END AS declared_length
FROM code_lists
UNION ALL SELECT 'agents', agent_id, agent_name, true, 100 FROM agents
UNION ALL SELECT 'agrotechnical_operations', agrotechnical_operation_id,
    agrotechnical_operation_name, true, 50 FROM agrotechnical_operations
UNION ALL SELECT 'meteo_locations', meteo_location_id, meteo_location_name, true, 50
    FROM meteo_locations
UNION ALL SELECT 'farm_fields', field_id, field_name, soil_grid_imported, 100 FROM farm_fields
UNION ALL SELECT 'field_tasks', field_task_id, NULL, created_on < TIMESTAMP '2025-01-01', NULL
    FROM field_tasks
