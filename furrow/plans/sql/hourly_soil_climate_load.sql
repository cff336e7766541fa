-- The hourly soil climate table after two loads.
-- uses: day_marked_readings
SELECT meteo_location_id, m1 AS soil_moisture, m2 AS soil_moisture_10cm, m3 AS soil_temperature,
       m4 AS soil_temperature_10cm, meteo_time, created_on
FROM day_marked_readings
WHERE feed = 'soil_climate'
