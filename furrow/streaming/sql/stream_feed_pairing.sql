-- When each hourly feed first delivered each location's day.
-- uses: hourly_readings
WITH arrivals AS (
    SELECT feed, meteo_location_id, created_on, min(meteo_time)::DATE AS weather_date
    FROM hourly_readings
    WHERE meteo_time IS NOT NULL
    GROUP BY feed, meteo_landing_id, meteo_location_id, created_on
)
SELECT meteo_location_id, weather_date,
       min(created_on) FILTER (feed = 'weather') AS weather_on,
       min(created_on) FILTER (feed = 'soil_climate') AS soil_climate_on,
       CASE WHEN count(DISTINCT feed) = 2 THEN greatest(weather_on, soil_climate_on) END
           AS complete_on
FROM arrivals
GROUP BY meteo_location_id, weather_date
