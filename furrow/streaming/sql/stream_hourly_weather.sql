-- Every hour of every good weather payload.
-- uses: hourly_readings
SELECT meteo_landing_id, meteo_location_id, hour_index, m1 AS air_temperature, m2 AS humidity,
       m3 AS precipitation, m4 AS pressure, meteo_time, created_on
FROM hourly_readings
WHERE feed = 'weather'
