-- The greatest value of each soil measure per field and depth.
-- uses: payload_profiles
SELECT field_id, soil_depth, max(COLUMNS(* EXCLUDE (field_id, created_on, soil_depth)))
FROM payload_profiles
GROUP BY field_id, soil_depth
