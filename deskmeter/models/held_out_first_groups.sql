-- The tickets that group_routing scores, with their true first group.
SELECT ticket_id, first(value ORDER BY updated, value) AS actual_group
FROM ticket JOIN ticket_field_history ON ticket_id = id
WHERE field_name = 'group_id' AND value IS NOT NULL AND created_at >= TIMESTAMP '2023-11-01'
GROUP BY ALL
