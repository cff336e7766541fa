-- The control totals of staging after the two recorded days.
-- uses: fetched_hourly_payloads as hourly_payloads
-- uses: fetched_soil_payloads as soil_payloads
-- uses: hourly_readings
-- uses: soil_profile
SELECT feed, meteo_location_id AS source_id, count(*) AS staged_rows,
       min(meteo_time) AS first_time, max(meteo_time) AS last_time,
       sum(if(feed = 'weather', m1, m3))::DECIMAL(28, 6) AS value_sum
FROM hourly_readings
GROUP BY feed, meteo_location_id
UNION ALL
SELECT 'soil', field_id, count(*), NULL, NULL, sum(clay)::DECIMAL(28, 6)
FROM soil_profile
GROUP BY field_id
