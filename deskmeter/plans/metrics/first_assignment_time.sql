-- uses: schedule_versions, standard_openings
WITH taken AS (
    SELECT id AS ticket_id, min(updated) FILTER (field_name = 'assignee_id' AND value IS NOT NULL) AS taken_at
    FROM ticket LEFT JOIN ticket_field_history h ON h.ticket_id = id
    GROUP BY id
), segments AS (
    SELECT
        ticket_id, schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', assigned) % 604800 + 30) // 60 AS begins,
        (greatest(date_sub('second', assigned, least(replaced, taken_at)), 0) + 30) // 60 AS lasts
    FROM taken JOIN schedule_versions USING (ticket_id)
    WHERE taken_at IS NOT NULL
)
SELECT
    ticket_id,
    taken_at,
    sum(lasts)::BIGINT AS first_assignment_time_in_calendar_minutes,
    sum((
        SELECT sum(least(closes, begins + lasts) - greatest(opens, begins))
        FROM standard_openings o
        WHERE o.schedule_id = segments.schedule_id AND opens <= begins + lasts AND closes >= begins
    ))::BIGINT AS first_assignment_time_in_business_minutes
FROM taken LEFT JOIN segments USING (ticket_id)
GROUP BY ticket_id, taken_at
