-- Each NDVI against the median of its crop on its date.
-- uses: field_ndvi_series
-- uses: field_season_crops
SELECT s.field_id, scene_date, crop_id, ndvi,
       count(*) OVER peers AS peer_count, median(ndvi) OVER peers AS peer_median,
       peer_count >= 3 AND peer_median - ndvi > 0.1 AS is_lagging
FROM field_ndvi_series s
JOIN field_season_crops c ON c.field_id = s.field_id AND season = year(scene_date)
WHERE crop_id IS NOT NULL
WINDOW peers AS (PARTITION BY crop_id, scene_date)
