-- The thickness-weighted mean of each soil measure down to 30 cm.
-- uses: soil_profile
WITH layers AS (
    SELECT *, TRY_CAST(regexp_extract(soil_depth, '^(\d+)-(\d+)cm$', 2) AS INTEGER) AS bottom,
           bottom - TRY_CAST(regexp_extract(soil_depth, '^(\d+)-(\d+)cm$', 1) AS INTEGER) AS cm
    FROM soil_profile
)
SELECT field_id, count(*) AS depth_count,
       weighted_avg(COLUMNS('^(bdod|clay|silt|sand|nitrogen|soc|phh2o|cec)$'), cm) AS "\1"
FROM layers
WHERE cm > 0 AND bottom <= 30
GROUP BY field_id
