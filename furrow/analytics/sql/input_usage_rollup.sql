-- Quantities per unit, season, organization and agent type, with subtotals.
SELECT (grouping(season_id) + grouping(agro_organization_id) + grouping(agent_type_id))::INTEGER
           AS rollup_level,
       measurement_unit_id, season_id, agro_organization_id, agent_type_id,
       count(*) AS task_count, count(DISTINCT field_id) AS field_count,
       sum(total_quantity)::DECIMAL(22, 3) AS total_quantity
FROM field_tasks LEFT JOIN agents USING (agent_id)
GROUP BY measurement_unit_id, ROLLUP (season_id, agro_organization_id, agent_type_id)
