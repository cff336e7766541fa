-- Every catalogue row whose files are readable, with its interval and index statistics.
-- uses: readable_sidecars
-- uses: image_statistics
SELECT c.sat_metadata_id, c.field_id, s.interval_from, s.interval_to, i.* EXCLUDE (path),
       c.created_on
FROM satellite_metadata c
JOIN readable_sidecars s ON s.path = c.response_meta_path
JOIN image_statistics i ON i.path = c.image_path
