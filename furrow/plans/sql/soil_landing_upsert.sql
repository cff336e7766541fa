-- Each field's newest soil payload, and the newest of the first batch that held the field.
SELECT field_id, first(soil_grid_data ORDER BY s.created_on DESC) AS soil_grid_data,
       max(s.created_on) AS created_on,
       coalesce(
           max(s.created_on) FILTER (s.created_on < TIMESTAMP '2025-04-15'),
           max(s.created_on) FILTER (s.created_on < TIMESTAMP '2025-06-01'),
           max(s.created_on)
       ) AS first_created_on
FROM soil_data s
GROUP BY field_id
