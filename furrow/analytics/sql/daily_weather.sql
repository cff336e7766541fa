-- The weather per location and day.
-- uses: weather_hourly_latest
SELECT meteo_location_id, meteo_time::DATE AS weather_date, count(*) AS hour_count,
       min(air_temperature) AS temperature_min, max(air_temperature) AS temperature_max,
       sum(air_temperature)::DOUBLE / count(air_temperature) AS temperature_mean,
       sum(humidity)::DOUBLE / count(humidity) AS humidity_mean,
       sum(pressure)::DOUBLE / count(pressure) AS pressure_mean,
       sum(precipitation)::DECIMAL(28, 6) AS rain_mm
FROM weather_hourly_latest
GROUP BY ALL
