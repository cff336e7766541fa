-- Sequences of frosty times that are at most an hour apart.
-- uses: hourly_readings
WITH frosty AS (
    SELECT meteo_location_id, meteo_time, min(m1) AS coldest,
           meteo_time > lag(meteo_time) OVER (PARTITION BY meteo_location_id ORDER BY meteo_time)
               + INTERVAL 1 HOUR AS is_break
    FROM hourly_readings
    WHERE feed = 'weather' AND m1 < 0 AND meteo_time IS NOT NULL
    GROUP BY meteo_location_id, meteo_time
), numbered AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY meteo_location_id ORDER BY meteo_time)
        AS event
    FROM frosty
)
SELECT meteo_location_id, min(meteo_time) AS first_time, max(meteo_time) AS last_time,
       count(*) AS frost_hours, min(coldest) AS temperature_min
FROM numbered
GROUP BY meteo_location_id, event
