-- Which crop follows which.
-- uses: field_season_crops
WITH counts AS (
    SELECT later.season, earlier.crop_id AS previous_crop_id, later.crop_id,
           count(*) AS field_count, coalesce(sum(area_ha), 0)::DECIMAL(21, 2) AS area_ha
    FROM field_season_crops earlier
    JOIN field_season_crops later
        ON later.field_id = earlier.field_id AND later.season = earlier.season + 1
    LEFT JOIN farm_fields f ON f.field_id = later.field_id
    WHERE earlier.crop_id IS NOT NULL AND later.crop_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, field_count / sum(field_count) OVER (PARTITION BY season, previous_crop_id) AS share
FROM counts
