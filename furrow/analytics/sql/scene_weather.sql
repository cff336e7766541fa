-- The weather during each scene's interval.
-- uses: scene_intervals
-- uses: weather_hourly_latest
SELECT sat_metadata_id, field_id, count(meteo_time) AS hour_count,
       sum(precipitation)::DECIMAL(28, 6) AS rain_mm,
       sum(air_temperature)::DOUBLE / count(air_temperature) AS temperature_mean
FROM scene_intervals
LEFT JOIN farm_fields f USING (field_id)
LEFT JOIN weather_hourly_latest w
    ON w.meteo_location_id = f.meteo_location_id
    AND meteo_time BETWEEN interval_from AND interval_to
GROUP BY ALL
