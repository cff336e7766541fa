-- The tasks that repeat an earlier entry of the same work.
SELECT field_task_id, first(field_task_id) OVER same_work AS original_task_id,
       count(*) OVER same_work AS entries
FROM field_tasks
WINDOW same_work AS (
    PARTITION BY agrotechnical_operation_id, agro_organization_id, field_id, crop_id, variety_id,
        production_type_id, agent_id, season_id, due_date, measurement_unit_id, quantity_ha,
        total_quantity
    ORDER BY created_on NULLS LAST, field_task_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
QUALIFY field_task_id <> original_task_id
