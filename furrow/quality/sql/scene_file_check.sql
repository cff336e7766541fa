-- Whether each scene's files exist and can be read.
-- uses: readable_images
-- uses: readable_sidecars
SELECT sat_metadata_id, field_id, CASE
    WHEN i.path IS NULL AND s.path IS NULL THEN 'missing_both'
    WHEN i.path IS NULL THEN 'missing_image'
    WHEN s.path IS NULL THEN 'missing_sidecar'
    WHEN i.path NOT IN (SELECT path FROM readable_images) THEN 'bad_image'
    WHEN s.path NOT IN (SELECT path FROM readable_sidecars) THEN 'bad_sidecar'
    ELSE 'ok'
END AS status
FROM satellite_metadata
LEFT JOIN scene_files i ON i.path = image_path
LEFT JOIN scene_files s ON s.path = response_meta_path
