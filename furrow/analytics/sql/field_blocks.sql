-- Blocks of one organization's fields that are chained by steps of at most 300 metres.
-- uses: point_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT d.field_id, d.other_id
    FROM point_distances d
    JOIN farm_fields a ON a.field_id = d.field_id
    JOIN farm_fields b ON b.field_id = d.other_id
    WHERE other_kind = 'field' AND distance_km <= 0.3
      AND (a.agro_organization_id = b.agro_organization_id OR a.field_id = b.field_id)
), reached AS (
    FROM links
    UNION
    SELECT r.field_id, l.other_id FROM reached r JOIN links l ON l.field_id = r.other_id
)
SELECT r.field_id, min(other_id) AS block_id, count(*) AS block_fields,
       coalesce(sum(area_ha), 0)::DECIMAL(21, 2) AS block_ha
FROM reached r JOIN farm_fields f ON f.field_id = r.other_id
GROUP BY r.field_id
