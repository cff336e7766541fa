-- Runs of at least five dry days, with the fields of their location.
-- uses: daily_weather
WITH dry AS (
    SELECT *, weather_date - row_number() OVER (
        PARTITION BY meteo_location_id ORDER BY weather_date)::INTEGER AS run
    FROM daily_weather
    WHERE rain_mm < 1
), spells AS (
    SELECT meteo_location_id, min(weather_date) AS first_date, max(weather_date) AS last_date,
           count(*) AS day_count
    FROM dry
    GROUP BY meteo_location_id, run
    HAVING count(*) >= 5
)
SELECT spells.*, count(field_id) AS field_count,
       coalesce(sum(area_ha), 0)::DECIMAL(21, 2) AS area_ha
FROM spells LEFT JOIN farm_fields USING (meteo_location_id)
GROUP BY ALL
