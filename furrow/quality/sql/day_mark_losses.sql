-- The payloads that arrive at or after 09:00 on a day that already had an earlier one.
-- uses: judged_hourly_payloads
SELECT DISTINCT feed, meteo_landing_id, meteo_location_id, created_on, len(hours) AS hour_count
FROM judged_hourly_payloads
WHERE reason IS NULL AND len(hours) > 0
QUALIFY hour(created_on) >= 9
    AND min(hour(created_on)) OVER (PARTITION BY feed, created_on::DATE) < 9
