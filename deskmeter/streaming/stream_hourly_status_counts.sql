SELECT
    date_trunc('hour', updated) AS hour_start,
    value AS status,
    count(DISTINCT (ticket_id, updated)) AS write_count,
    count(DISTINCT ticket_id) AS ticket_count
FROM ticket_field_history
WHERE field_name = 'status' AND value IN ('new', 'open', 'pending', 'hold', 'solved', 'closed')
    AND synced_at <= updated + INTERVAL 24 HOUR
GROUP BY ALL
