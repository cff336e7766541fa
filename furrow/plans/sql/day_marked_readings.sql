-- The hours that two loads with a day mark take in.
-- uses: hourly_readings
WITH readings AS (
    SELECT *, created_on < TIMESTAMP '2025-05-01 09:00:00' AS in_first_load
    FROM hourly_readings
    WHERE created_on::DATE > DATE '2000-01-01'
)
SELECT * FROM readings
QUALIFY in_first_load OR coalesce(
    created_on::DATE > max(created_on::DATE) FILTER (in_first_load) OVER (PARTITION BY feed), true)
