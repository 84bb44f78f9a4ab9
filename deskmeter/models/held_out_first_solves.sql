-- The solves that reopen_risk scores, with their true outcome.
WITH statuses AS (
    SELECT *, min(updated) FILTER (value = 'solved') OVER (PARTITION BY ticket_id) AS solved_at
    FROM ticket_field_history
    WHERE field_name = 'status' AND ticket_id IN (SELECT id FROM ticket)
)
SELECT
    ticket_id,
    solved_at,
    count(*) FILTER (value = 'open' AND date_sub('second', solved_at, updated) BETWEEN 1 AND 604800) > 0 AS reopened
FROM statuses
WHERE solved_at >= TIMESTAMP '2023-11-01' AND solved_at < TIMESTAMP '2024-02-08'
GROUP BY ALL
