-- The requests of 1 July 2025.
-- uses: request_points
SELECT feed, source_id, endpoint, lon, lat, measures, depths, value_key, start_date, end_date
FROM request_points JOIN (VALUES
    ('soil', 'properties/query', 'bdod,cec,clay,nitrogen,phh2o,sand,silt,soc',
     '0-5cm,0-15cm,15-30cm', 'mean', NULL, NULL),
    ('weather', 'weather/point', 'airTemperature,pressure,humidity,precipitation',
     NULL, 'sg', '2025-06-30', '2025-07-01'),
    ('soil_climate', 'bio/point',
     'soilMoisture,soilMoisture10cm,soilTemperature,soilTemperature10cm',
     NULL, 'sg', '2025-06-30', '2025-07-01')
) parameters (feed, endpoint, measures, depths, value_key, start_date, end_date) USING (feed)
WHERE lon IS NOT NULL
