-- Every feed and field or location that an ingest covers.
-- uses: parsed_points
SELECT 'soil' AS feed, source_id, lon, lat
FROM parsed_points JOIN farm_fields ON field_id = source_id
WHERE source_kind = 'field' AND NOT soil_grid_imported
UNION ALL
SELECT unnest(['weather', 'soil_climate']), source_id, lon, lat
FROM parsed_points
WHERE source_kind = 'location'
