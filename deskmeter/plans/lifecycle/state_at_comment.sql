-- uses: field_validity_intervals, schedule_versions
SELECT
    id AS comment_id, c.ticket_id, created,
    max(value) FILTER (field_name = 'status') AS status,
    max(value) FILTER (field_name = 'priority') AS priority,
    max(value) FILTER (field_name = 'group_id') AS group_id,
    max(value) FILTER (field_name = 'assignee_id') AS assignee_id,
    schedule_id
FROM ticket_comment c
LEFT JOIN field_validity_intervals f ON f.ticket_id = c.ticket_id AND valid_from <= created AND created < valid_until
LEFT JOIN schedule_versions s
    ON s.ticket_id = c.ticket_id AND assigned <= created AND created < coalesce(replaced, 'infinity')
GROUP BY ALL
