-- Every soil payload with its scaled means and the reason why it is bad, if it is.
-- uses: soil_payloads
WITH documents AS (
    SELECT field_id, created_on, CASE WHEN json_valid(payload) THEN payload END AS document
    FROM soil_payloads
), layered AS (
    SELECT *, [
        layer FOR layer IN json_extract(document, '$.properties.layers[*]')
        IF (layer ->> 'name') IN ('bdod', 'clay', 'silt', 'sand', 'nitrogen', 'soc', 'phh2o', 'cec')
    ] AS layers
    FROM documents
), listed AS (
    SELECT *, flatten([[{
        'measure': layer ->> 'name',
        'soil_depth': part ->> 'label',
        'text': part ->> '$.values.mean',
        'reading': TRY_CAST(round(
            TRY_CAST(part ->> '$.values.mean' AS DECIMAL(30, 18))
            * CASE WHEN (layer ->> 'name') IN ('bdod', 'nitrogen') THEN 0.01 ELSE 0.10 END, 2
        ) AS DECIMAL(5, 2))
    } FOR part IN json_extract(layer, '$.depths[*]')] FOR layer IN layers]) AS means
    FROM layered
)
SELECT field_id, created_on, means, CASE
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
    WHEN json_type(document, '$.properties.layers') NOT IN ('ARRAY', 'NULL') OR list_contains(
        [json_type(layer, '$.depths') IN ('ARRAY', 'NULL') FOR layer IN layers], false
    ) THEN 'bad_shape'
    WHEN list_contains(
        [regexp_full_match(m.text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') FOR m IN means], false
    ) THEN 'bad_number'
    WHEN list_contains([m.text IS NOT NULL AND m.reading IS NULL FOR m IN means], true)
        THEN 'out_of_range'
END AS reason
FROM listed
