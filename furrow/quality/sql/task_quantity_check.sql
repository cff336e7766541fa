-- The tasks whose total does not fit their rate and the field's area.
SELECT field_task_id, field_id, total_quantity,
       (quantity_ha::DECIMAL(24, 3) * area_ha)::DECIMAL(24, 5) AS expected_total,
       (total_quantity - expected_total)::DECIMAL(25, 5) AS difference
FROM field_tasks JOIN farm_fields USING (field_id)
WHERE abs(difference) > 0.001 AND abs(difference) > 0.01 * abs(expected_total)
