-- The schedule that each ticket was first assigned.
SELECT DISTINCT ON (ticket_id) ticket_id, schedule_id FROM ticket_schedule ORDER BY ticket_id, created_at, schedule_id
