-- Marks and row counts of the four large staging tables over three runs.
-- uses: hourly_readings
-- uses: measured_scenes
WITH sources AS (
    SELECT 'field_tasks' AS table_name, created_on FROM field_tasks
    UNION ALL
    SELECT if(feed = 'weather', 'hourly_meteo_data', 'hourly_agro_meteo_data'), created_on
    FROM hourly_readings
    UNION ALL
    SELECT 'vegetation_indices', created_on FROM measured_scenes
), loaded AS (
    SELECT *, if(created_on < TIMESTAMP '2025-05-01', 1, 2) AS loaded_in
    FROM sources
    WHERE created_on > TIMESTAMP '1970-01-01'
), runs AS (
    SELECT table_name, unnest([1, 2, 3]) AS run_number
    FROM (SELECT unnest([
        'field_tasks', 'hourly_meteo_data', 'hourly_agro_meteo_data', 'vegetation_indices'
    ]) AS table_name)
)
SELECT table_name, run_number,
       coalesce(max(created_on) FILTER (loaded_in < run_number), TIMESTAMP '1970-01-01')
           AS mark_before,
       count(*) FILTER (loaded_in = run_number) AS rows_appended,
       coalesce(max(created_on) FILTER (loaded_in <= run_number), TIMESTAMP '1970-01-01')
           AS mark_after,
       count(*) FILTER (loaded_in <= run_number) AS rows_after
FROM runs LEFT JOIN loaded USING (table_name)
GROUP BY table_name, run_number
