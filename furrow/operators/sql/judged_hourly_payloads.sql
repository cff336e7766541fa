-- Every hourly payload with the texts of its hours and the reason why it is bad, if it is.
-- uses: hourly_payloads
WITH documents AS (
    SELECT * EXCLUDE (payload), CASE WHEN json_valid(payload) THEN payload END AS document
    FROM hourly_payloads
), texts AS (
    SELECT *, list_transform(json_extract(document, '$.hours[*]'), lambda hour: {
        'time': json_extract_string(hour, '$.time'),
        'measures': CASE feed
            WHEN 'weather' THEN json_extract_string(hour, [
                '$.airTemperature.sg', '$.humidity.sg', '$.precipitation.sg', '$.pressure.sg'])
            ELSE json_extract_string(hour, [
                '$.soilMoisture.sg', '$.soilMoisture10cm.sg',
                '$.soilTemperature.sg', '$.soilTemperature10cm.sg'])
        END
    }) AS hours
    FROM documents
), listed AS (
    SELECT *,
           [n FOR n IN flatten([hour.measures FOR hour IN hours]) IF n IS NOT NULL] AS numbers,
           [hour.time FOR hour IN hours IF hour.time IS NOT NULL] AS times
    FROM texts
)
SELECT feed, meteo_landing_id, meteo_location_id, created_on, hours, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
    WHEN json_type(document, '$.hours') NOT IN ('ARRAY', 'NULL') THEN 'bad_shape'
    WHEN list_contains(
        [regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR n IN numbers], false
    ) THEN 'bad_number'
    WHEN list_contains([TRY_CAST(regexp_extract(
        t, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d[:.\d]*)(Z|[+-]\d\d:?\d*)?$', 1
    ) AS TIMESTAMP) IS NULL FOR t IN times], true) THEN 'bad_time'
    WHEN list_contains([TRY_CAST(n AS DECIMAL(18, 6)) IS NULL FOR n IN numbers], true)
        THEN 'out_of_range'
END AS reason
FROM listed
