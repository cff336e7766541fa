-- The newest weather reading per location and time.
-- uses: newest_readings
SELECT meteo_location_id, meteo_time, m1 AS air_temperature, m2 AS humidity, m3 AS precipitation,
       m4 AS pressure, created_on
FROM newest_readings
WHERE feed = 'weather'
