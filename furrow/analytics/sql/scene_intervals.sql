-- The interval of every scene with a readable sidecar.
-- uses: readable_sidecars
SELECT sat_metadata_id, field_id, interval_from, interval_to
FROM satellite_metadata JOIN readable_sidecars ON path = response_meta_path
