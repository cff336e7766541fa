-- The index statistics and sample counts of every readable image.
-- uses: scene_pixels
-- uses: pixel_indices
WITH per_index AS (
    SELECT path, name, {
        'min': min(value), 'max': max(value), 'mean': avg(value),
        'stdev': if(bool_or(isinf(value)), 'NaN', stddev_pop(value) FILTER (isfinite(value)))
    } AS figures
    FROM (
        SELECT path, unnest(['ndvi', 'savi', 'wdrvi']) AS name,
               unnest([ndvi, savi, wdrvi])::DOUBLE AS value
        FROM pixel_indices
    )
    WHERE NOT isnan(value)
    GROUP BY ALL
), counts AS (
    SELECT path, sum(isnan(b4)::INTEGER + isnan(b8)::INTEGER)::BIGINT AS no_data_count,
           2 * count(*) - no_data_count AS sample_count
    FROM scene_pixels
    GROUP BY path
), wide AS (
    SELECT counts.*,
           n.figures.min AS indices_ndvi_min, n.figures.max AS indices_ndvi_max,
           n.figures.mean AS indices_ndvi_mean, n.figures.stdev AS indices_ndvi_stdev,
           s.figures.min AS indices_savi_min, s.figures.max AS indices_savi_max,
           s.figures.mean AS indices_savi_mean, s.figures.stdev AS indices_savi_stdev,
           w.figures.min AS indices_wdrvi_min, w.figures.max AS indices_wdrvi_max,
           w.figures.mean AS indices_wdrvi_mean, w.figures.stdev AS indices_wdrvi_stdev
    FROM counts
    LEFT JOIN per_index n ON n.path = counts.path AND n.name = 'ndvi'
    LEFT JOIN per_index s ON s.path = counts.path AND s.name = 'savi'
    LEFT JOIN per_index w ON w.path = counts.path AND w.name = 'wdrvi'
)
SELECT path, coalesce(COLUMNS('^indices_.*'), 'NaN') AS "\0", sample_count, no_data_count FROM wide
