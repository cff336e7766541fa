-- The index table after two runs.
-- uses: measured_scenes
SELECT sat_metadata_id AS vegetation_index_id, * REPLACE (
    if(created_on <= TIMESTAMP '2025-05-01', TIMESTAMP '2025-05-01', TIMESTAMP '2025-07-01')
        AS created_on)
FROM measured_scenes
