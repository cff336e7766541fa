-- The newest reading per feed, location and time.
-- uses: hourly_readings
SELECT * FROM hourly_readings
WHERE meteo_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed, meteo_location_id, meteo_time
    ORDER BY created_on DESC, meteo_landing_id DESC, hour_index DESC
) = 1
