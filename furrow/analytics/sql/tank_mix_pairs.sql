-- Pairs of plant protection agents that share at least three mixes.
-- uses: grouped_tasks
WITH uses AS (
    SELECT field_id, due_date, agent_id, count(*) OVER (PARTITION BY agent_id) AS mixes
    FROM (SELECT DISTINCT field_id, due_date, agent_id FROM grouped_tasks
          WHERE task_group = 'protection')
    WHERE field_id IS NOT NULL AND due_date IS NOT NULL AND agent_id IS NOT NULL
)
SELECT a.agent_id AS agent_a, b.agent_id AS agent_b, count(*) AS mix_count,
       count(*) * (SELECT count(DISTINCT (field_id, due_date)) FROM uses) / (a.mixes * b.mixes)
           AS lift
FROM uses a JOIN uses b USING (field_id, due_date)
WHERE a.agent_id < b.agent_id
GROUP BY a.agent_id, b.agent_id, a.mixes, b.mixes
HAVING count(*) >= 3
