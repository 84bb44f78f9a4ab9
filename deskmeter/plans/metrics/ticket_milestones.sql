-- Every ticket's counts and event times.
-- uses: field_versions, staff_replies
SELECT
    t.id AS ticket_id,
    CASE WHEN bool_or(field_name = 'group_id')
        THEN count(DISTINCT value) FILTER (field_name = 'group_id') END AS group_stations,
    CASE WHEN bool_or(field_name = 'assignee_id')
        THEN count(DISTINCT value) FILTER (field_name = 'assignee_id') END AS assignee_stations,
    (
        SELECT count(*)
        FROM field_versions a JOIN field_versions b USING (ticket_id, field_name)
        WHERE a.ticket_id = t.id AND a.field_name = 'status' AND b.version_number = a.version_number + 1
            AND a.value = 'solved' AND b.value = 'open'
    ) AS reopens,
    (SELECT nullif(count(*), 0) FROM staff_replies r WHERE r.ticket_id = t.id) AS replies,
    max(updated) FILTER (user_id = t.assignee_id) AS assignee_updated_at,
    max(updated) FILTER (user_id = t.requester_id) AS requester_updated_at,
    max(updated) FILTER (field_name = 'status') AS status_updated_at,
    min(updated) FILTER (field_name = 'assignee_id') AS initially_assigned_at,
    max(updated) FILTER (field_name = 'assignee_id') AS assigned_at,
    max(updated) FILTER (value = 'solved') AS solved_at,
    (SELECT max(created) FROM ticket_comment c WHERE c.ticket_id = t.id) AS latest_comment_added_at
FROM ticket t LEFT JOIN ticket_field_history h ON h.ticket_id = t.id
GROUP BY t.id
