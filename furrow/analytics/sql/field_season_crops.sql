-- The crop, sowing and harvest of each field and season.
-- uses: grouped_tasks
WITH tasks AS (
    SELECT t.*, s.season::INTEGER AS season,
           count(t.crop_id) OVER (PARTITION BY field_id, s.season, t.crop_id) AS mentions
    FROM grouped_tasks t JOIN code_lists s ON s.list_name = 'seasons' AND s.entry_id = t.season_id
    WHERE field_id IS NOT NULL AND s.season IS NOT NULL
)
SELECT field_id, season, count(*) AS task_count,
       first(crop_id ORDER BY mentions DESC, crop_id) AS crop_id,
       min(due_date) FILTER (task_group = 'sowing') AS sown_on,
       max(due_date) FILTER (task_group = 'harvest') AS harvested_on
FROM tasks
GROUP BY field_id, season
