-- Plant protection agents applied more than once to a field in a season.
-- uses: grouped_tasks
WITH days AS (
    SELECT field_id, season_id, agent_id, list_sort(list(DISTINCT due_date)) AS dates
    FROM grouped_tasks
    WHERE task_group = 'protection' AND field_id IS NOT NULL AND season_id IS NOT NULL
      AND agent_id IS NOT NULL AND due_date IS NOT NULL
    GROUP BY ALL
)
SELECT field_id, season_id, agent_id, len(dates) AS applications, dates[1] AS first_date,
       dates[-1] AS last_date,
       list_min([dates[i + 1] - dates[i] FOR i IN range(1, len(dates))])::INTEGER
           AS shortest_gap_days
FROM days
WHERE len(dates) > 1
