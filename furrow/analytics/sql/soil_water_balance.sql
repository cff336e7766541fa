-- The soil water store, carried from day to day.
-- uses: daily_weather
WITH RECURSIVE days AS MATERIALIZED (
    SELECT meteo_location_id, weather_date, coalesce(rain_mm, 0) AS rain_mm,
           round(greatest(coalesce(temperature_max, 0)::DECIMAL(28, 6) * 0.2, 0), 6)::DECIMAL(18, 6)
               AS loss_mm,
           row_number() OVER (PARTITION BY meteo_location_id ORDER BY weather_date) AS step
    FROM daily_weather
), levels AS (
    SELECT DISTINCT meteo_location_id, 0::BIGINT AS step, 100::DECIMAL(18, 6) AS water_mm FROM days
    UNION ALL
    SELECT d.meteo_location_id, d.step, least(greatest(water_mm + rain_mm - loss_mm, 0), 100)
    FROM levels l JOIN days d ON d.meteo_location_id = l.meteo_location_id AND d.step = l.step + 1
)
SELECT meteo_location_id, weather_date, loss_mm, water_mm, water_mm < 50 AS needs_water
FROM days JOIN levels USING (meteo_location_id, step)
