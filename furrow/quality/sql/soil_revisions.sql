-- The soil values that differ between a field's first and last good payload.
-- uses: judged_soil_payloads
WITH payloads AS (
    SELECT *, min(created_on) OVER field AS earliest, max(created_on) OVER field AS latest
    FROM judged_soil_payloads
    WHERE reason IS NULL
    WINDOW field AS (PARTITION BY field_id)
)
SELECT field_id, soil_depth, measure,
       max(reading) FILTER (created_on = earliest) AS first_reading,
       max(reading) FILTER (created_on = latest) AS latest_reading
FROM (SELECT * EXCLUDE (means), unnest(means, recursive := true) FROM payloads)
GROUP BY field_id, soil_depth, measure
HAVING first_reading IS DISTINCT FROM latest_reading
