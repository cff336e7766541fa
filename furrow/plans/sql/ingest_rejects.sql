-- The requests of 1 July 2025 that fail, and why.
-- uses: request_replies
SELECT feed, source_id,
       CASE WHEN lon IS NULL THEN 'bad_point' WHEN status IS NULL THEN 'no_reply'
            WHEN status >= 400 THEN 'http_error' ELSE 'bad_body' END AS reason,
       status
FROM request_points
LEFT JOIN (FROM request_replies WHERE call_date = DATE '2025-07-01' AND attempt = 1)
    USING (feed, source_id)
WHERE succeeded IS NOT TRUE
