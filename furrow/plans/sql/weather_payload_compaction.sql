-- The newest weather readings as one JSON payload per location and day.
-- uses: weather_hourly_latest
SELECT meteo_location_id, meteo_time::DATE AS weather_date, count(*) AS hour_count,
       '{"hours":[' || string_agg('{' || concat_ws(',',
           '"time":"' || replace(meteo_time::VARCHAR, ' ', 'T') || '+00:00"',
           '"airTemperature":{"sg":' || air_temperature || '}',
           '"humidity":{"sg":' || humidity || '}',
           '"precipitation":{"sg":' || precipitation || '}',
           '"pressure":{"sg":' || pressure || '}'
       ) || '}', ',' ORDER BY meteo_time) || ']}' AS payload
FROM weather_hourly_latest
GROUP BY ALL
