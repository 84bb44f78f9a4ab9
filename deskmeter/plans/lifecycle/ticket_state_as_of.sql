SELECT
    id AS ticket_id,
    last(value ORDER BY updated, value NULLS FIRST) FILTER (field_name = 'status') AS status,
    last(value ORDER BY updated, value NULLS FIRST) FILTER (field_name = 'priority') AS priority,
    last(value ORDER BY updated, value NULLS FIRST) FILTER (field_name = 'group_id') AS group_id,
    last(value ORDER BY updated, value NULLS FIRST) FILTER (field_name = 'assignee_id') AS assignee_id,
    max(updated) FILTER (field_name = 'status') AS status_updated_at,
    last(value ORDER BY updated, value NULLS FIRST)
        FILTER (field_name = 'status' AND h.synced_at <= TIMESTAMP '2023-10-04') AS status_as_known
FROM ticket LEFT JOIN ticket_field_history h ON h.ticket_id = id AND updated <= TIMESTAMP '2023-10-04'
WHERE created_at <= TIMESTAMP '2023-10-04'
GROUP BY id
