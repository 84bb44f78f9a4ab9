-- uses: ticket_events, schedule_versions
SELECT ticket_id, event_name, schedule_id, event_at, assigned AS assigned_at
FROM ticket_events JOIN schedule_versions USING (ticket_id)
WHERE assigned < event_at
QUALIFY rank() OVER (PARTITION BY ticket_id, event_name ORDER BY assigned DESC) = 1
