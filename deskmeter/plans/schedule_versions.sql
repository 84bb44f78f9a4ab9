-- The distinct assignments of each ticket, each with the time of the next.
SELECT *, lead(assigned) OVER (PARTITION BY ticket_id ORDER BY assigned, schedule_id) AS replaced
FROM (SELECT DISTINCT ticket_id, schedule_id, created_at AS assigned FROM ticket_schedule)
