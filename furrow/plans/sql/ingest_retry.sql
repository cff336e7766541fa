-- The last outcome of each request of 1 July 2025 when a failure is retried once.
-- uses: request_replies
WITH replies AS (
    FROM request_replies WHERE call_date = DATE '2025-07-01'
), last_attempts AS (
    SELECT feed, source_id, if(succeeded, 1, 2) AS attempt
    FROM request_points LEFT JOIN (FROM replies WHERE attempt = 1) USING (feed, source_id)
    WHERE lon IS NOT NULL
)
SELECT feed, source_id, last_attempts.attempt AS attempts, coalesce(succeeded, false) AS succeeded,
       response_id, status
FROM last_attempts LEFT JOIN replies USING (feed, source_id, attempt)
