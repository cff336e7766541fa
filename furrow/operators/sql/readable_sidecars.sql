-- The interval of every file that is a readable sidecar.
WITH texts AS (
    SELECT path, try(decode(content)) AS text FROM scene_files
), bounds AS (
    SELECT path, [
        TRY_CAST(regexp_extract(
            t, '^(\d{4}-\d\d-\d\d[T ]\d\d:\d\d[:.\d]*)(Z|[+-]\d\d:?\d*)?$', 1) AS TIMESTAMP)
        FOR t IN json_extract_string(CASE WHEN json_valid(text) THEN text END, [
            '$.request.payload.input.data[0].dataFilter.timeRange.from',
            '$.request.payload.input.data[0].dataFilter.timeRange.to'])
    ] AS times
    FROM texts
)
SELECT path, times[1] AS interval_from, times[2] AS interval_to
FROM bounds
WHERE interval_from IS NOT NULL AND interval_to IS NOT NULL
