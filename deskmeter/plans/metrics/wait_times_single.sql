-- uses: field_versions, schedule_before_event, standard_openings, wait_weights
WITH slices AS (
    SELECT
        id AS ticket_id, value AS status, schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', updated) % 604800 + 30) // 60 AS begins,
        coalesce((date_sub('second', updated, coalesce(replaced, TIMESTAMP '2024-02-15')) + 30) // 60, 0) AS calendar
    FROM ticket
    LEFT JOIN field_versions f ON f.ticket_id = id AND field_name = 'status'
    LEFT JOIN schedule_before_event s ON s.ticket_id = id AND event_name = 'last_solve'
), measured AS (
    SELECT *, (
        SELECT sum(least(closes, begins + calendar) - greatest(opens, begins))
        FROM standard_openings o
        WHERE o.schedule_id = slices.schedule_id AND opens <= begins + calendar AND closes >= begins
    ) AS business
    FROM slices
)
SELECT
    ticket_id,
    sum(calendar * coalesce(agent_wait, 0))::BIGINT AS agent_wait_time_in_calendar_minutes,
    sum(business * coalesce(agent_wait, 0))::BIGINT AS agent_wait_time_in_business_minutes,
    sum(calendar * coalesce(requester_wait, 0))::BIGINT AS requester_wait_time_in_calendar_minutes,
    sum(business * coalesce(requester_wait, 0))::BIGINT AS requester_wait_time_in_business_minutes,
    sum(calendar * coalesce(on_hold, 0))::BIGINT AS on_hold_time_in_calendar_minutes,
    sum(business * coalesce(on_hold, 0))::BIGINT AS on_hold_time_in_business_minutes
FROM measured LEFT JOIN wait_weights USING (status)
GROUP BY ticket_id
