-- uses: durations_multi
SELECT
    id AS ticket_id,
    calendar AS reply_time_in_calendar_minutes,
    business AS reply_time_in_business_minutes
FROM ticket LEFT JOIN durations_multi d ON d.ticket_id = id AND event_name = 'first_reply'
