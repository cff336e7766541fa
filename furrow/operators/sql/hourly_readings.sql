-- One row per hour of every good payload, with the feed's four measures as m1 to m4.
-- uses: judged_hourly_payloads
SELECT feed, meteo_landing_id, meteo_location_id, created_on, (place - 1)::INTEGER AS hour_index,
       TRY_CAST(regexp_extract(hour.time, '^.{16}[:.\d]*') AS TIMESTAMP) AS meteo_time,
       TRY_CAST(hour.measures[1] AS DECIMAL(18, 6)) AS m1,
       TRY_CAST(hour.measures[2] AS DECIMAL(18, 6)) AS m2,
       TRY_CAST(hour.measures[3] AS DECIMAL(18, 6)) AS m3,
       TRY_CAST(hour.measures[4] AS DECIMAL(18, 6)) AS m4
FROM (
    SELECT * EXCLUDE (hours), unnest(hours) AS hour, generate_subscripts(hours, 1) AS place
    FROM judged_hourly_payloads
    WHERE reason IS NULL
)
