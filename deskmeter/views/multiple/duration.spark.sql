-- Minutes to an event, summed over the assignments that held before it.
WITH segments AS (
    SELECT
        ticket_id, schedule_id,
        {schema}.minutes_from_week_start(valid_from) AS begins,
        {schema}.rounded_minutes(valid_from, {schema}.strict_earliest(valid_until, {event})) AS lasts
    FROM {schema}.schedule_versions JOIN {schema}.{events} USING (ticket_id)
), totals AS (
    SELECT ticket_id, sum(lasts) AS calendar, sum({schema}.business_minutes(shifts, begins, lasts)) AS business
    FROM segments LEFT JOIN {schema}.opening_hours USING (schedule_id)
    GROUP BY ticket_id
)
SELECT ticket_id, calendar AS {name}_in_calendar_minutes, business AS {name}_in_business_minutes
FROM (SELECT id AS ticket_id FROM {source}.ticket)
{listed} JOIN {schema}.{events} USING (ticket_id)
LEFT JOIN totals USING (ticket_id)
