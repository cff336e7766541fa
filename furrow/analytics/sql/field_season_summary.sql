-- The 2025 season of every field.
-- uses: field_season_crops
-- uses: topsoil_summary
-- uses: daily_weather
-- uses: field_ndvi_series
WITH weather AS (
    SELECT meteo_location_id, sum(rain_mm) AS rain_mm,
           count(*) FILTER (temperature_min < 0) AS frost_days
    FROM daily_weather
    WHERE year(weather_date) = 2025
    GROUP BY meteo_location_id
), vegetation AS (
    SELECT field_id, count(*) AS scene_count, max(ndvi) AS ndvi_peak,
           first(scene_date ORDER BY ndvi DESC, scene_date) AS ndvi_peak_date
    FROM field_ndvi_series
    WHERE year(scene_date) = 2025
    GROUP BY field_id
)
SELECT field_id, agro_organization_id, area_ha, crop_id, sown_on,
       coalesce(task_count, 0) AS task_count, phh2o, soc, rain_mm,
       coalesce(frost_days, 0) AS frost_days, coalesce(scene_count, 0) AS scene_count,
       ndvi_peak, ndvi_peak_date
FROM farm_fields
LEFT JOIN (FROM field_season_crops WHERE season = 2025) USING (field_id)
LEFT JOIN topsoil_summary USING (field_id)
LEFT JOIN weather USING (meteo_location_id)
LEFT JOIN vegetation USING (field_id)
