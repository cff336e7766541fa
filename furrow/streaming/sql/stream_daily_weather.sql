-- The daily figures that the stream ends with.
-- uses: daily_weather
SELECT meteo_location_id, weather_date, hour_count, temperature_min, temperature_max, rain_mm
FROM daily_weather
