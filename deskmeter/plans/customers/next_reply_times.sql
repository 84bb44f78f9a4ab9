-- Customer comments of one turn have the same number of staff replies before them.
WITH messages AS (
    SELECT DISTINCT c.id, ticket_id, created, user_id, role <> 'end-user' AS by_staff
    FROM ticket_comment c JOIN helpdesk_user u ON u.id = user_id
    WHERE public AND role IN ('end-user', 'agent', 'admin')
), counted AS (
    SELECT *, count(*) FILTER (by_staff) OVER (PARTITION BY ticket_id ORDER BY created, id) AS replies FROM messages
), turns AS (
    SELECT ticket_id, replies, min(created) AS asked_at, count(*) AS message_count
    FROM counted
    WHERE NOT by_staff
    GROUP BY ALL
)
SELECT
    t.ticket_id,
    row_number() OVER (PARTITION BY t.ticket_id ORDER BY t.replies) AS turn_number,
    asked_at, message_count,
    created AS answered_at,
    user_id AS answered_by,
    date_sub('second', asked_at, created) AS wait_seconds
FROM turns t LEFT JOIN counted a ON a.ticket_id = t.ticket_id AND by_staff AND a.replies = t.replies + 1
