-- Known, null and unknown values of each id column of the tasks.
WITH masters (column_name, master) AS (VALUES
    ('field_id', 'table farm_fields'),
    ('agent_id', 'table agents'),
    ('agrotechnical_operation_id', 'table agrotechnical_operations'),
    ('agro_organization_id', 'list agro_organizations'),
    ('crop_id', 'list crops'),
    ('variety_id', 'list varieties'),
    ('production_type_id', 'list production_types'),
    ('season_id', 'list seasons'),
    ('measurement_unit_id', 'list measurement_units')
), known AS (
    SELECT 'table farm_fields' AS master, field_id AS id FROM farm_fields
    UNION ALL SELECT 'table agents', agent_id FROM agents
    UNION ALL SELECT 'table agrotechnical_operations', agrotechnical_operation_id
    FROM agrotechnical_operations
    UNION ALL SELECT 'list ' || list_name, entry_id FROM code_lists
), uses AS (
    FROM field_tasks UNPIVOT INCLUDE NULLS (used FOR column_name IN (
        field_id, agent_id, agrotechnical_operation_id, agro_organization_id, crop_id, variety_id,
        production_type_id, season_id, measurement_unit_id))
)
SELECT column_name, count(id) AS matched_rows, count(field_task_id) - count(used) AS null_rows,
       count(used) - count(id) AS unknown_rows,
       count(DISTINCT used) FILTER (id IS NULL) AS unknown_ids,
       min(field_task_id) FILTER (id IS NULL AND used IS NOT NULL) AS first_unknown_task
FROM masters m
LEFT JOIN uses USING (column_name)
LEFT JOIN known k ON k.master = m.master AND id = used
GROUP BY column_name
