-- uses: field_versions
SELECT
    ticket_id,
    max(value) FILTER (field_name = 'status') AS status,
    max(value) FILTER (field_name = 'priority') AS priority,
    max(value) FILTER (field_name = 'group_id') AS group_id,
    max(value) FILTER (field_name = 'assignee_id') AS assignee_id,
    max(updated) AS last_updated
FROM field_versions
WHERE replaced IS NULL
GROUP BY ticket_id
