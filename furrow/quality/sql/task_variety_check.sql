-- The tasks whose variety belongs to another crop.
SELECT field_task_id, field_id, variety_id, t.crop_id, v.crop_id AS variety_crop_id
FROM field_tasks t JOIN code_lists v ON v.list_name = 'varieties' AND v.entry_id = t.variety_id
WHERE t.crop_id <> v.crop_id
