-- uses: ticket_events, schedule_versions, standard_openings
WITH segments AS (
    SELECT
        ticket_id, assigned, schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', assigned) % 604800 + 30) // 60 AS begins,
        (greatest(date_sub('second', assigned, least(replaced, event_at)), 0) + 30) // 60 AS lasts
    FROM ticket_events JOIN schedule_versions USING (ticket_id)
    WHERE event_name = 'last_solve' AND ticket_id IN (SELECT id FROM ticket)
)
SELECT
    ticket_id, assigned AS assigned_at, schedule_id, week_number,
    greatest(opens, begins) - 10080 * week_number AS start_minute,
    least(closes, begins + lasts) - 10080 * week_number AS end_minute,
    end_minute - start_minute AS scheduled_minutes
FROM segments JOIN standard_openings USING (schedule_id)
WHERE scheduled_minutes > 0
