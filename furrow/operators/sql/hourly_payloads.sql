-- The payloads of both hourly feeds.
SELECT 'weather' AS feed, meteo_landing_id, meteo_location_id, meteo_data AS payload, created_on
FROM meteo_data
UNION ALL
SELECT 'soil_climate', meteo_landing_id, meteo_location_id, agro_meteo_data, created_on
FROM agro_meteo_data
