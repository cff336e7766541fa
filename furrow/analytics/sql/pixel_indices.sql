-- The three vegetation indices of every pixel, in single precision.
-- uses: scene_pixels
WITH terms AS (
    SELECT *, b8 - b4 AS n_top, b8 + b4 AS n_bottom,
           n_top * 1.5::FLOAT AS s_top, n_bottom + 0.5::FLOAT AS s_bottom,
           0.1::FLOAT * b8 - b4 AS w_top, 0.1::FLOAT * b8 + b4 AS w_bottom
    FROM scene_pixels
)
SELECT path, pixel_row, pixel_col,
       if(n_bottom = 0, n_top * 'inf'::FLOAT, n_top / n_bottom) AS ndvi,
       if(s_bottom = 0, s_top * 'inf'::FLOAT, s_top / s_bottom) AS savi,
       if(w_bottom = 0, w_top * 'inf'::FLOAT, w_top / w_bottom) AS wdrvi
FROM terms
