-- The air temperatures that are more than 8 degrees from the median of their neighbours.
-- uses: weather_hourly_latest
WITH compared AS (
    SELECT meteo_location_id, r.meteo_time, r.air_temperature, count(*) AS neighbours,
           median(n.air_temperature::DECIMAL(28, 7)) AS middle
    FROM weather_hourly_latest r JOIN weather_hourly_latest n USING (meteo_location_id)
    WHERE n.air_temperature IS NOT NULL AND n.meteo_time <> r.meteo_time
      AND n.meteo_time BETWEEN r.meteo_time - INTERVAL 3 HOUR AND r.meteo_time + INTERVAL 3 HOUR
    GROUP BY ALL
)
SELECT * EXCLUDE (middle), middle::DOUBLE AS neighbour_median
FROM compared
WHERE neighbours >= 3 AND abs(air_temperature - middle) > 8
