-- Minutes from creation to each event, summed over the schedules that tie for last before it.
-- uses: ticket_events, schedule_before_event, standard_openings
WITH spans AS (
    SELECT
        e.ticket_id, e.event_name, schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', created_at) % 604800 + 30) // 60 AS begins,
        (greatest(date_sub('second', created_at, e.event_at), 0) + 30) // 60 AS lasts
    FROM ticket_events e
    JOIN ticket ON id = e.ticket_id
    LEFT JOIN schedule_before_event USING (ticket_id, event_name)
)
SELECT
    ticket_id,
    event_name,
    sum(lasts)::BIGINT AS calendar,
    sum((
        SELECT sum(least(closes, begins + lasts) - greatest(opens, begins))
        FROM standard_openings o
        WHERE o.schedule_id = spans.schedule_id AND opens <= begins + lasts AND closes >= begins
    ))::BIGINT AS business
FROM spans
GROUP BY ticket_id, event_name
