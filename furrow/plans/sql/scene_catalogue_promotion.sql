-- The exploration catalogue after two promotions.
WITH landed AS (
    SELECT sat_metadata_id, field_id,
           replace(image_path, '/landing/', '/raw_zone/') AS image_path,
           replace(response_meta_path, '/landing/', '/raw_zone/') AS response_meta_path, created_on
    FROM satellite_metadata
)
SELECT * FROM landed scene
WHERE created_on < TIMESTAMP '2025-05-01' OR NOT EXISTS (
    FROM landed earlier
    WHERE earlier.created_on < TIMESTAMP '2025-05-01'
      AND earlier.field_id = scene.field_id AND earlier.image_path = scene.image_path
)
