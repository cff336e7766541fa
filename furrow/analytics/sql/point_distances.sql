-- The distance from every field to every field and location on the globe, by brute force.
-- uses: parsed_points
WITH points AS (
    FROM parsed_points WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
)
SELECT a.source_id AS field_id, b.source_kind AS other_kind, b.source_id AS other_id,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
       ))) AS distance_km
FROM points a, points b
WHERE a.source_kind = 'field'
