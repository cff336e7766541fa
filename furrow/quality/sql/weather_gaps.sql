-- The runs of hours without an air temperature.
-- uses: weather_hourly_latest
SELECT meteo_location_id,
       lag(covered) OVER (PARTITION BY meteo_location_id ORDER BY covered) + INTERVAL 1 HOUR
           AS gap_start,
       covered - INTERVAL 1 HOUR AS gap_end,
       date_diff('hour', gap_start, covered) AS missing_hours
FROM (
    SELECT DISTINCT meteo_location_id, date_trunc('hour', meteo_time) AS covered
    FROM weather_hourly_latest
    WHERE air_temperature IS NOT NULL
)
QUALIFY missing_hours > 0
