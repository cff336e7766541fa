-- The soil climate per location and day.
-- uses: newest_readings
SELECT meteo_location_id, meteo_time::DATE AS weather_date, count(*) AS hour_count,
       min(m3) AS soil_temperature_min, max(m3) AS soil_temperature_max,
       sum(m1)::DOUBLE / count(m1) AS soil_moisture_mean,
       sum(m2)::DOUBLE / count(m2) AS soil_moisture_10cm_mean,
       sum(m3)::DOUBLE / count(m3) AS soil_temperature_mean,
       sum(m4)::DOUBLE / count(m4) AS soil_temperature_10cm_mean
FROM newest_readings
WHERE feed = 'soil_climate'
GROUP BY ALL
