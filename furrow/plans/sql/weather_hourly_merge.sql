-- What each of three batches changes in the table of newest weather readings.
-- uses: hourly_readings
WITH batches AS (
    SELECT CASE WHEN created_on < TIMESTAMP '2025-04-15' THEN 1
                WHEN created_on < TIMESTAMP '2025-06-01' THEN 2 ELSE 3 END AS batch_number,
           meteo_location_id, meteo_time, [m1, m2, m3, m4] AS measures
    FROM hourly_readings
    WHERE feed = 'weather' AND meteo_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY batch_number, meteo_location_id, meteo_time
        ORDER BY created_on DESC, meteo_landing_id DESC, hour_index DESC
    ) = 1
), compared AS (
    SELECT *, lag(measures) OVER (PARTITION BY meteo_location_id, meteo_time ORDER BY batch_number)
        AS stored
    FROM batches
), counts AS (
    SELECT batch_number, meteo_location_id, count(*) - count(stored) AS inserted,
           count(stored) FILTER (stored IS DISTINCT FROM measures) AS updated,
           count(stored) FILTER (stored IS NOT DISTINCT FROM measures) AS unchanged
    FROM compared
    GROUP BY batch_number, meteo_location_id
)
SELECT *, sum(inserted) OVER (PARTITION BY meteo_location_id ORDER BY batch_number)::BIGINT
    AS rows_after
FROM counts
