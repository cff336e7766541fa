-- The soil payloads.
SELECT field_id, soil_grid_data AS payload, created_on FROM soil_data
