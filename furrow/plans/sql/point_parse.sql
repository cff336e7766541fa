-- The coordinates of every field and location, and whether they could be read.
-- uses: parsed_points
SELECT source_kind, source_id, lon IS NOT NULL AS is_valid, lon, lat FROM parsed_points
