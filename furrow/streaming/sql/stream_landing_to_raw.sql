-- Every weather payload once, by checksum.
SELECT DISTINCT meteo_landing_id, meteo_location_id, created_on, md5(m.meteo_data) AS payload_md5
FROM meteo_data m
