-- What each hourly feed has delivered for each location.
-- uses: hourly_readings
WITH deliveries AS (
    SELECT feed, meteo_location_id, count(DISTINCT meteo_landing_id) AS payloads,
           count(DISTINCT meteo_landing_id) FILTER (reason IS NOT NULL) AS bad_payloads,
           max(created_on) AS last_created_on
    FROM judged_hourly_payloads
    GROUP BY feed, meteo_location_id
), times AS (
    SELECT feed, meteo_location_id, max(meteo_time) AS last_meteo_time
    FROM hourly_readings
    GROUP BY ALL
)
SELECT meteo_location_id, feed, coalesce(payloads, 0) AS payloads,
       coalesce(bad_payloads, 0) AS bad_payloads, last_created_on, last_meteo_time,
       coalesce(last_meteo_time < TIMESTAMP '2025-06-29', true) AS is_stale
FROM (SELECT meteo_location_id, unnest(['weather', 'soil_climate']) AS feed FROM meteo_locations)
LEFT JOIN deliveries USING (feed, meteo_location_id)
LEFT JOIN times USING (feed, meteo_location_id)
