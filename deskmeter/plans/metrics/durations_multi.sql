-- Minutes to each event, summed over the assignments that held before it.
-- uses: ticket_events, schedule_versions, standard_openings
WITH segments AS (
    SELECT
        ticket_id, event_name, schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', assigned) % 604800 + 30) // 60 AS begins,
        (greatest(date_sub('second', assigned, least(replaced, event_at)), 0) + 30) // 60 AS lasts
    FROM ticket_events JOIN schedule_versions USING (ticket_id)
)
SELECT
    ticket_id,
    event_name,
    sum(lasts)::BIGINT AS calendar,
    sum((
        SELECT sum(least(closes, begins + lasts) - greatest(opens, begins))
        FROM standard_openings o
        WHERE o.schedule_id = segments.schedule_id AND opens <= begins + lasts AND closes >= begins
    ))::BIGINT AS business
FROM segments
GROUP BY ticket_id, event_name
