-- The coordinates of every field and weather location; null where the text is no valid point.
WITH texts AS (
    SELECT 'field' AS source_kind, field_id AS source_id, centroid_coordinates_wkt AS wkt
    FROM farm_fields
    UNION ALL
    SELECT 'location', meteo_location_id, meteo_coordinates_wkt FROM meteo_locations
), matched AS (
    SELECT *, regexp_extract(
        wkt, '^POINT\s*\(\s*(-?(?:\d+\.?\d*|\.\d+))\s+(-?(?:\d+\.?\d*|\.\d+))\s*\)', ['lon', 'lat']
    ) AS found
    FROM texts
)
SELECT source_kind, source_id,
       TRY_CAST(found.lon AS DOUBLE) AS lon, TRY_CAST(found.lat AS DOUBLE) AS lat
FROM matched
