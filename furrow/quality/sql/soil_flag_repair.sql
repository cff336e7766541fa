-- Whether each field really has soil values.
-- uses: soil_profile
WITH judged AS (
    SELECT field_id, soil_grid_imported AS old_flag, CASE WHEN old_flag IS NOT NULL THEN
        field_id IN (
            SELECT field_id FROM soil_profile
            WHERE coalesce(bdod, clay, silt, sand, nitrogen, soc, phh2o, cec) IS NOT NULL)
    END AS new_flag
    FROM farm_fields
)
SELECT field_id, old_flag, new_flag AS soil_grid_imported,
       old_flag IS DISTINCT FROM new_flag AS changed
FROM judged
