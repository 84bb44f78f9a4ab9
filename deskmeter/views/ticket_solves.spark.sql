-- The first and last solve of each ticket that has one. Any field valued 'solved' marks a solve.
SELECT ticket_id, min(updated) AS first_solved_at, max(updated) AS solved_at
FROM {source}.ticket_field_history
WHERE value = 'solved'
GROUP BY ticket_id
