-- The weather location nearest to each field.
-- uses: point_distances
SELECT field_id, meteo_location_id, other_id AS nearest_location_id, distance_km,
       meteo_location_id IS NOT DISTINCT FROM other_id AS is_assigned
FROM point_distances JOIN farm_fields USING (field_id)
WHERE other_kind = 'location'
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY distance_km, other_id) = 1
