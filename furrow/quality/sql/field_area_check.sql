-- The area of each field's boundary next to the recorded one.
WITH outlines AS (
    SELECT field_id, regexp_replace(field_polygon_wkt, '\s*([(),])\s*', '\1', 'g') AS wkt
    FROM farm_fields
), usable AS (
    FROM outlines
    WHERE regexp_full_match(
        regexp_replace(
            regexp_replace(wkt, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?', 'n', 'g'),
            '\(n\s+n(,n\s+n){3,}\)', 'r', 'g'),
        '\s*(POLYGON\(r(,r)*\)|MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\))')
), rings AS (
    SELECT field_id, if(ring[1] = ',', -1, 1) AS sign,
           TRY_CAST(regexp_extract(wkt, '\([^\s(]+\s+([^,]+)', 1) AS DOUBLE) AS latitude,
           [regexp_split_to_array(pair, '\s+')::DOUBLE[] FOR pair IN split(ring[3:-2], ',')] AS p
    FROM (SELECT *, unnest(regexp_extract_all(wkt, '[(,]\([^()]*\)')) AS ring FROM usable)
), areas AS (
    SELECT field_id, sum(sign * abs(list_sum([
        (p[i][1] - p[1][1]) * (p[i + 1][2] - p[1][2])
        - (p[i + 1][1] - p[1][1]) * (p[i][2] - p[1][2])
        FOR i IN range(1, len(p))
    ])) / 2) * abs(cos(radians(latitude))) * (pow(111195, 2) / 10000) AS polygon_ha
    FROM rings
    GROUP BY field_id, latitude
    HAVING bool_and(p[1] = p[-1])
)
SELECT field_id, area_ha, polygon_ha, abs(area_ha - polygon_ha) > 0.1 * polygon_ha AS is_mismatch
FROM farm_fields LEFT JOIN areas USING (field_id)
