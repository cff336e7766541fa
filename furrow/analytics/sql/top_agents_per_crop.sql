-- The three agents of each type with the most treated land per season and crop.
WITH coverage AS (
    SELECT season_id, crop_id, agent_type_id, agent_id, agent_name, count(*) AS field_count,
           coalesce(sum(area_ha), 0)::DECIMAL(21, 2) AS treated_ha
    FROM (SELECT DISTINCT season_id, crop_id, agent_id, field_id FROM field_tasks)
    JOIN farm_fields USING (field_id)
    JOIN agents USING (agent_id)
    WHERE season_id IS NOT NULL AND crop_id IS NOT NULL AND agent_type_id IS NOT NULL
    GROUP BY ALL
)
SELECT season_id, crop_id, agent_type_id,
       row_number() OVER (
           PARTITION BY season_id, crop_id, agent_type_id ORDER BY treated_ha DESC, agent_id
       )::INTEGER AS place,
       agent_id, agent_name, field_count, treated_ha
FROM coverage
QUALIFY place <= 3
