-- The pixels and hectares of each vigour class in each scene.
-- uses: readable_sidecars
-- uses: pixel_indices
WITH counts AS (
    SELECT sat_metadata_id,
           CASE WHEN ndvi < 0.2 THEN 'bare' WHEN ndvi < 0.4 THEN 'sparse'
                WHEN ndvi < 0.6 THEN 'moderate' ELSE 'dense' END AS vigour_class,
           field_id, count(*) AS pixel_count
    FROM satellite_metadata
    JOIN readable_sidecars s ON s.path = response_meta_path
    JOIN pixel_indices p ON p.path = image_path
    WHERE isfinite(ndvi)
    GROUP BY ALL
)
SELECT counts.*, pixel_count / sum(pixel_count) OVER (PARTITION BY sat_metadata_id) AS share,
       share * area_ha AS class_ha
FROM counts LEFT JOIN farm_fields USING (field_id)
