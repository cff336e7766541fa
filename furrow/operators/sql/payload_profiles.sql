-- The profile that each good soil payload gives on its own.
-- uses: judged_soil_payloads
SELECT field_id, created_on, soil_depth,
       max(reading) FILTER (measure = 'bdod') AS bdod,
       max(reading) FILTER (measure = 'clay') AS clay,
       max(reading) FILTER (measure = 'silt') AS silt,
       max(reading) FILTER (measure = 'sand') AS sand,
       max(reading) FILTER (measure = 'nitrogen') AS nitrogen,
       max(reading) FILTER (measure = 'soc') AS soc,
       max(reading) FILTER (measure = 'phh2o') AS phh2o,
       max(reading) FILTER (measure = 'cec') AS cec
FROM (
    SELECT field_id, created_on, unnest(means, recursive := true)
    FROM judged_soil_payloads
    WHERE reason IS NULL
)
GROUP BY ALL
