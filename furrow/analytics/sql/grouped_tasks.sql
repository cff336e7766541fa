-- Every task with the tidied name of its operation's group.
SELECT t.*, lower(trim(g.entry_name, ' ')) AS task_group
FROM field_tasks t
LEFT JOIN agrotechnical_operations o USING (agrotechnical_operation_id)
LEFT JOIN code_lists g
    ON g.list_name = 'agrotechnical_operation_groups'
    AND g.entry_id = o.agrotechnical_operation_group_id
