-- The soil climate landing table after the two recorded days.
-- uses: fetched_hourly_payloads
SELECT meteo_landing_id, meteo_location_id, created_on::DATE AS run_date, payload AS agro_meteo_data
FROM fetched_hourly_payloads
WHERE feed = 'soil_climate'
