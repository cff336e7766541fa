-- The soil profiles after two loads, stamped on the Zagreb clock.
-- uses: payload_profiles
WITH seen AS (
    SELECT * EXCLUDE (created_on), if(
        created_on < TIMESTAMP '2025-03-25',
        TIMESTAMP '2025-03-25 10:00:00',
        TIMESTAMP '2025-07-01 11:00:00'
    ) AS loaded_on
    FROM payload_profiles
    QUALIFY loaded_on = min(loaded_on) OVER (PARTITION BY field_id)
)
SELECT field_id, soil_depth, max(COLUMNS(* EXCLUDE (field_id, soil_depth, loaded_on))),
       loaded_on AS created_on
FROM seen
GROUP BY field_id, soil_depth, loaded_on
