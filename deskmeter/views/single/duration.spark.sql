-- Minutes from creation to an event, by the schedule in force just before it. Schedules that tie each count in full.
WITH spans AS (
    SELECT
        ticket_id, schedule_id,
        {schema}.minutes_from_week_start(created_at) AS begins,
        {schema}.rounded_minutes(created_at, {event}) AS lasts
    FROM (SELECT id AS ticket_id, created_at FROM {source}.ticket)
    LEFT JOIN {schema}.{events} USING (ticket_id)
    LEFT JOIN {schema}.schedule_before_{event} USING (ticket_id)
)
SELECT
    ticket_id,
    sum(lasts) AS {name}_in_calendar_minutes,
    sum({schema}.business_minutes(shifts, begins, lasts)) AS {name}_in_business_minutes
FROM spans LEFT JOIN {schema}.opening_hours USING (schedule_id)
GROUP BY ticket_id
