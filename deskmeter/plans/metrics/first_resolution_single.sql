-- uses: durations_single
SELECT
    id AS ticket_id,
    calendar AS first_resolution_time_in_calendar_minutes,
    business AS first_resolution_time_in_business_minutes
FROM ticket LEFT JOIN durations_single d ON d.ticket_id = id AND event_name = 'first_solve'
