-- The greatest finite NDVI per pixel among a field's equally sized images of a month.
-- uses: readable_sidecars
-- uses: pixel_indices
WITH stacks AS (
    SELECT DISTINCT field_id, date_trunc('month', interval_to)::DATE AS month_start,
           image_path AS path
    FROM satellite_metadata JOIN readable_sidecars s ON s.path = response_meta_path
    WHERE field_id IS NOT NULL
)
SELECT field_id, month_start, height::INTEGER AS height, width::INTEGER AS width,
       pixel_row, pixel_col, max(ndvi) AS ndvi_max, count(*) AS image_count
FROM stacks JOIN readable_images USING (path) JOIN pixel_indices USING (path)
WHERE isfinite(ndvi)
GROUP BY ALL
