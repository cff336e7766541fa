-- Every task with the names behind its ids.
SELECT t.field_task_id, t.field_id, t.due_date, t.quantity_ha, t.total_quantity,
       o.agrotechnical_operation_name AS operation_name, g.entry_name AS group_name,
       org.entry_name AS organization_name, f.field_name, f.area_ha, l.meteo_location_name,
       c.entry_name AS crop_name, v.entry_name AS variety_name,
       p.entry_name AS production_type_name, a.agent_name, k.entry_name AS agent_type_name,
       s.season::INTEGER AS season, u.entry_name AS unit_label
FROM field_tasks t
LEFT JOIN agrotechnical_operations o ON o.agrotechnical_operation_id = t.agrotechnical_operation_id
LEFT JOIN farm_fields f ON f.field_id = t.field_id
LEFT JOIN meteo_locations l ON l.meteo_location_id = f.meteo_location_id
LEFT JOIN agents a ON a.agent_id = t.agent_id
LEFT JOIN code_lists g
    ON g.list_name = 'agrotechnical_operation_groups'
    AND g.entry_id = o.agrotechnical_operation_group_id
LEFT JOIN code_lists org
    ON org.list_name = 'agro_organizations' AND org.entry_id = t.agro_organization_id
LEFT JOIN code_lists c ON c.list_name = 'crops' AND c.entry_id = t.crop_id
LEFT JOIN code_lists v ON v.list_name = 'varieties' AND v.entry_id = t.variety_id
LEFT JOIN code_lists p ON p.list_name = 'production_types' AND p.entry_id = t.production_type_id
LEFT JOIN code_lists k ON k.list_name = 'agent_types' AND k.entry_id = a.agent_type_id
LEFT JOIN code_lists s ON s.list_name = 'seasons' AND s.entry_id = t.season_id
LEFT JOIN code_lists u ON u.list_name = 'measurement_units' AND u.entry_id = t.measurement_unit_id
