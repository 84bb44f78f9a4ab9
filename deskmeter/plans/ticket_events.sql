-- The up to three events that end a ticket's durations.
-- uses: staff_replies
SELECT ticket_id, 'first_reply' AS event_name, min(created) AS event_at FROM staff_replies GROUP BY ticket_id
UNION ALL
SELECT ticket_id, unnest(['first_solve', 'last_solve']), unnest([min(updated), max(updated)])
FROM ticket_field_history
WHERE value = 'solved'
GROUP BY ticket_id
