-- The field register without its flag.
SELECT * EXCLUDE (soil_grid_imported) FROM farm_fields
