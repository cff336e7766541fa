-- One NDVI per field and date, and how it developed.
-- uses: measured_scenes
WITH dates AS (
    SELECT field_id, interval_to::DATE AS scene_date, sat_metadata_id, indices_ndvi_mean AS ndvi
    FROM measured_scenes
    WHERE field_id IS NOT NULL AND isfinite(indices_ndvi_mean)
    QUALIFY row_number() OVER (
        PARTITION BY field_id, scene_date ORDER BY sample_count DESC, sat_metadata_id DESC
    ) = 1
)
SELECT *, lag(ndvi) OVER by_date AS previous_ndvi,
       (scene_date - lag(scene_date) OVER by_date)::INTEGER AS gap_days,
       max(ndvi) OVER by_date AS peak_ndvi
FROM dates
WINDOW by_date AS (PARTITION BY field_id ORDER BY scene_date)
