-- Every measure and value key that the hourly services have sent.
-- uses: hourly_payloads
WITH hours AS (
    SELECT feed, created_on, unnest(
        json_extract(CASE WHEN json_valid(payload) THEN payload END, '$.hours[*]')) AS hour
    FROM hourly_payloads
), measures AS (
    SELECT feed, created_on, measure, json_extract(hour, '/' || measure) AS sent
    FROM (SELECT *, unnest(json_keys(hour)) AS measure FROM hours)
)
SELECT feed, measure, value_key, count(*) AS occurrences,
       count(*) FILTER (json_type(sent, '/' || value_key) = 'NULL') AS null_values,
       min(created_on) AS first_seen, max(created_on) AS last_seen,
       value_key = 'sg' AND list_contains(if(
           feed = 'weather',
           ['airTemperature', 'humidity', 'precipitation', 'pressure'],
           ['soilMoisture', 'soilMoisture10cm', 'soilTemperature', 'soilTemperature10cm']
       ), measure) AS is_loaded
FROM (SELECT *, unnest(json_keys(sent)) AS value_key FROM measures)
GROUP BY feed, measure, value_key
