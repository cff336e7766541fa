-- A regular hourly temperature series with short gaps bridged.
-- uses: weather_hourly_latest
WITH known AS (
    SELECT meteo_location_id, meteo_time, air_temperature::DOUBLE AS value
    FROM weather_hourly_latest
    WHERE air_temperature IS NOT NULL AND meteo_time = date_trunc('hour', meteo_time)
), grid AS (
    SELECT meteo_location_id,
           unnest(generate_series(min(meteo_time), max(meteo_time), INTERVAL 1 HOUR)) AS meteo_time
    FROM known
    GROUP BY meteo_location_id
), bracketed AS (
    SELECT g.*, b.value AS earlier, a.value AS later,
           date_diff('hour', b.meteo_time, g.meteo_time) AS passed,
           date_diff('hour', b.meteo_time, a.meteo_time) AS span
    FROM grid g
    ASOF JOIN known b ON b.meteo_location_id = g.meteo_location_id AND g.meteo_time >= b.meteo_time
    ASOF JOIN known a ON a.meteo_location_id = g.meteo_location_id AND g.meteo_time <= a.meteo_time
)
SELECT meteo_location_id, meteo_time,
       CASE WHEN span = 0 THEN earlier
            WHEN span <= 7 THEN earlier + (later - earlier) * passed / span END AS air_temperature,
       CASE WHEN span = 0 THEN 'observed' WHEN span <= 7 THEN 'filled' ELSE 'missing' END AS origin
FROM bracketed
