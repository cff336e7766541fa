-- The newest soil climate reading of each location's latest hour.
-- uses: newest_readings
SELECT meteo_location_id, meteo_time, m1 AS soil_moisture, m2 AS soil_moisture_10cm,
       m3 AS soil_temperature, m4 AS soil_temperature_10cm, created_on
FROM newest_readings
WHERE feed = 'soil_climate'
QUALIFY meteo_time = max(meteo_time) OVER (PARTITION BY meteo_location_id)
