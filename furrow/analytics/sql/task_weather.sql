-- Each task with the weather of its day and the rain of the next two.
-- uses: daily_weather
SELECT field_task_id, field_id, f.meteo_location_id, due_date,
       d.temperature_min, d.temperature_max, d.rain_mm,
       (SELECT sum(n.rain_mm) FROM daily_weather n
        WHERE n.meteo_location_id = d.meteo_location_id
          AND n.weather_date - d.weather_date IN (1, 2)) AS rain_next_2d
FROM field_tasks
JOIN farm_fields f USING (field_id)
JOIN daily_weather d ON d.meteo_location_id = f.meteo_location_id AND d.weather_date = due_date
