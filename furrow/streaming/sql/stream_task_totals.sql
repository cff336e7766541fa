-- Weekly totals per organization, operation group and unit.
SELECT date_trunc('week', due_date)::DATE AS week_start, agro_organization_id,
       agrotechnical_operation_group_id, measurement_unit_id, count(*) AS task_count,
       sum(total_quantity)::DECIMAL(22, 3) AS total_quantity, max(created_on) AS last_created_on
FROM field_tasks LEFT JOIN agrotechnical_operations USING (agrotechnical_operation_id)
WHERE due_date IS NOT NULL
GROUP BY ALL
