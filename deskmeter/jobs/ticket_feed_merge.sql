-- uses: ticket_feed_load
WITH deciding AS (
    SELECT DISTINCT ON (ticket_id) *
    FROM ticket_feed_load
    WHERE reject_reason IS NULL
    ORDER BY ticket_id, message_id DESC
)
SELECT ticket_id AS id, created_at, requester_id, assignee_id, subject, message_id AS last_message_id
FROM deciding
WHERE op = 'upsert'
UNION ALL
SELECT id, created_at, requester_id, assignee_id, subject, NULL
FROM ticket
WHERE id NOT IN (SELECT ticket_id FROM deciding)
