-- The layout of every file that is a complete, uncompressed strip TIFF of two or more bands.
WITH files AS (
    SELECT path, hex(content) AS digits, octet_length(content) AS size,
           starts_with(digits, '49492A00') AS is_little
    FROM scene_files
    WHERE is_little OR starts_with(digits, '4D4D002A')
), headers AS (
    SELECT *,
           TRY_CAST('0x' || regexp_replace(substr(digits, 9, 8), '(..)(..)(..)(..)',
               if(is_little, '\4\3\2\1', '\0')) AS BIGINT) AS directory,
           TRY_CAST('0x' || regexp_replace(substr(digits, 2 * directory + 1, 4), '(..)(..)',
               if(is_little, '\2\1', '\0')) AS BIGINT) AS entries
    FROM files
), entries AS (
    SELECT *, [
        TRY_CAST('0x' || regexp_replace(part, '(..)(..)(..)?(..)?',
            if(is_little, '\4\3\2\1', '\0')) AS BIGINT)
        FOR part IN [entry[1:4], entry[5:8], entry[9:16], entry[17:24]]
    ] AS fields, if(fields[2] = 3, 4, 8) * fields[3] AS length
    FROM (
        SELECT *, unnest(
            regexp_extract_all(substr(digits, 2 * directory + 5, 24 * entries), '.{24}')
        ) AS entry
        FROM headers
    )
), tags AS (
    SELECT path, is_little, size, map(list(fields[1]), list([
        TRY_CAST('0x' || regexp_replace(part, '(..)(..)(..)?(..)?',
            if(is_little, '\4\3\2\1', '\0')) AS BIGINT)
        FOR part IN regexp_extract_all(
            if(length <= 8, substr(entry, 17, length), substr(digits, 2 * fields[4] + 1, length)),
            if(fields[2] = 3, '.{4}', '.{8}'))
    ])) AS tag
    FROM entries
    WHERE fields[2] IN (3, 4)
    GROUP BY path, is_little, size
)
SELECT path, is_little, tag[256][1] AS width, tag[257][1] AS height, tag[277][1] AS bands,
       tag[258][1] AS bits, coalesce(tag[284][1], 1) = 2 AS is_planar,
       list_zip(tag[273], tag[279]) AS strips
FROM tags
WHERE coalesce(tag[259][1], 1) = 1 AND bands >= 2
  AND coalesce(tag[339][1], 1) = CASE bits WHEN 32 THEN 3 WHEN 16 THEN 1 END
  AND list_sum(tag[279]) * 8 >= width * height * bands * bits
  AND list_max([strip[1] + strip[2] FOR strip IN strips]) <= size
