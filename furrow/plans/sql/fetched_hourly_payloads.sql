-- The hourly payloads that the two recorded days land.
-- uses: request_replies
SELECT feed, (call_date - DATE '1970-01-01') * 100000000000031
           + (source_id % 100000000000031 + 100000000000031) % 100000000000031 AS meteo_landing_id,
       source_id AS meteo_location_id, body AS payload, call_date::TIMESTAMP AS created_on
FROM request_replies
WHERE feed <> 'soil' AND attempt = 1 AND succeeded
