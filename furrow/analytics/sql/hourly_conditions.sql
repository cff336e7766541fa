-- The newest readings of both hourly feeds side by side.
-- uses: weather_hourly_latest
SELECT meteo_location_id, meteo_time, air_temperature, humidity, precipitation, pressure,
       m1 AS soil_moisture, m2 AS soil_moisture_10cm,
       m3 AS soil_temperature, m4 AS soil_temperature_10cm,
       w.created_on IS NOT NULL AS has_weather, s.created_on IS NOT NULL AS has_soil_climate
FROM weather_hourly_latest w
FULL JOIN (FROM newest_readings WHERE feed = 'soil_climate') s USING (meteo_location_id, meteo_time)
