-- The payloads in raw after two runs, by checksum.
-- uses: hourly_payloads
SELECT feed, meteo_location_id AS source_id, meteo_landing_id,
       if(created_on < TIMESTAMP '2025-05-01', 1, 2) AS run_number, md5(payload) AS payload_md5
FROM hourly_payloads
UNION ALL
SELECT 'soil', field_id, NULL, if(created_on < TIMESTAMP '2025-05-01', 1, 2) AS run_number,
       md5(soil_grid_data)
FROM soil_data
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY run_number, created_on DESC) = 1
