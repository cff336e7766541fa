-- The bad payloads of all feeds.
-- uses: judged_soil_payloads
-- uses: judged_hourly_payloads
SELECT 'soil' AS feed, field_id AS source_id, created_on, reason
FROM judged_soil_payloads WHERE reason IS NOT NULL
UNION ALL
SELECT feed, meteo_location_id, created_on, reason
FROM judged_hourly_payloads WHERE reason IS NOT NULL
