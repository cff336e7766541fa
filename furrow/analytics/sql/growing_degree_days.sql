-- The growing degree days of each field and season.
-- uses: field_season_crops
-- uses: daily_weather
WITH days AS (
    SELECT field_id, season, crop_id, weather_date,
           greatest((temperature_min::DECIMAL(28, 6) + temperature_max) * 0.5 - 10, 0) AS warmth,
           sum(warmth) OVER (PARTITION BY field_id, season ORDER BY weather_date) AS so_far
    FROM field_season_crops
    JOIN farm_fields USING (field_id)
    JOIN daily_weather USING (meteo_location_id)
    WHERE temperature_min IS NOT NULL
      AND weather_date BETWEEN sown_on AND coalesce(harvested_on, make_date(season, 12, 31))
)
SELECT field_id, season, crop_id, count(*) AS day_count, sum(warmth)::DOUBLE AS degree_days,
       min(weather_date) FILTER (so_far >= 200) AS reached_200_on
FROM days
GROUP BY field_id, season, crop_id
