-- The hourly weather table after two loads.
-- uses: day_marked_readings
SELECT meteo_location_id, m1 AS air_temperature, m2 AS humidity, m3 AS precipitation,
       m4 AS pressure, meteo_time, created_on
FROM day_marked_readings
WHERE feed = 'weather'
