-- The recorded replies to each request, numbered by attempt within their day.
-- uses: request_points
SELECT feed, source_id, call_date, response_id, status, body,
       coalesce(status < 400 AND json_valid(body), false) AS succeeded,
       row_number() OVER (PARTITION BY feed, source_id, call_date ORDER BY response_id) AS attempt
FROM request_points JOIN api_responses USING (feed, lon, lat)
WHERE call_date IN (DATE '2025-07-01', DATE '2025-07-02')
