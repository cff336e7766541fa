-- The NDVI before and after each task.
-- uses: field_ndvi_series
SELECT field_task_id, t.field_id, due_date, b.scene_date AS before_date, b.ndvi AS ndvi_before,
       a.scene_date AS after_date, a.ndvi AS ndvi_after
FROM field_tasks t
ASOF JOIN field_ndvi_series b ON b.field_id = t.field_id AND t.due_date >= b.scene_date
ASOF JOIN field_ndvi_series a ON a.field_id = t.field_id AND t.due_date < a.scene_date
WHERE due_date - b.scene_date <= 21 AND a.scene_date - due_date <= 21
