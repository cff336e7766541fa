-- The first two bands of every pixel of every readable image.
-- uses: readable_images
WITH stored AS (
    SELECT i.* EXCLUDE (strips), regexp_extract_all(
        array_to_string(
            [substr(hex(content), 2 * strip[1] + 1, 2 * strip[2]) FOR strip IN strips], ''),
        if(bits = 16, '.{4}', '.{8}')
    ) AS words
    FROM readable_images i JOIN scene_files USING (path)
), samples AS (
    SELECT path, width, height, bits,
           if(is_planar, place // (width * height), place % bands) AS band,
           if(is_planar, place % (width * height), place // bands) AS pixel,
           ('0x' || if(is_little, word[7:8] || word[5:6] || word[3:4] || word[1:2], word))::UINTEGER
               AS number
    FROM (
        SELECT * EXCLUDE (words), unnest(words) AS word, unnest(range(len(words))) AS place
        FROM stored
    )
)
SELECT path, (pixel // width)::INTEGER AS pixel_row, (pixel % width)::INTEGER AS pixel_col,
       max(value) FILTER (band = 0) AS b4, max(value) FILTER (band = 1) AS b8
FROM (SELECT *, if(bits = 16, number::FLOAT, number::BIT::FLOAT) AS value FROM samples)
WHERE pixel < width * height
GROUP BY ALL
