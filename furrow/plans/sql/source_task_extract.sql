-- The tasks entered after the mark.
SELECT * FROM field_tasks WHERE created_on > TIMESTAMP '2024-09-30 22:00:00'
