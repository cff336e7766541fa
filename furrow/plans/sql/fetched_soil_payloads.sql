-- The soil payloads that the two recorded days land: each field's first success.
-- uses: request_replies
SELECT source_id AS field_id, arg_min(body, call_date) AS payload,
       min(call_date)::TIMESTAMP AS created_on
FROM request_replies
WHERE feed = 'soil' AND attempt = 1 AND succeeded
GROUP BY source_id
