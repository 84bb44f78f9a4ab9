-- uses: ticket_events, durations_multi
SELECT
    id AS ticket_id,
    calendar AS full_resolution_time_in_calendar_minutes,
    business AS full_resolution_time_in_business_minutes
FROM ticket LEFT JOIN durations_multi d ON d.ticket_id = id AND event_name = 'last_solve'
WHERE id IN (SELECT ticket_id FROM ticket_events WHERE event_name = 'last_solve')
