-- The tickets that review_sample draws from.
-- uses: ticket_events
SELECT assignee_id, date_trunc('month', event_at)::DATE AS month_start, list(id ORDER BY id) AS ids
FROM ticket JOIN ticket_events ON ticket_id = id AND event_name = 'last_solve'
WHERE assignee_id IS NOT NULL
GROUP BY ALL
