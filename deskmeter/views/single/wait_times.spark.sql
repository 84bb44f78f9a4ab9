-- Wait minutes by the schedule in force just before the last solve. Schedules that tie each count in full.
WITH slices AS (
    SELECT
        ticket_id, status, schedule_id,
        {schema}.minutes_from_week_start(at) AS begins,
        {schema}.rounded_minutes(at, least(replaced_at, {as_of})) AS calendar
    FROM {schema}.status_stretches LEFT JOIN {schema}.schedule_before_solved_at USING (ticket_id)
), measured AS (
    SELECT
        ticket_id, status, calendar,
        {schema}.business_minutes(shifts, begins, calendar) AS business,
        false AS is_ticket
    FROM slices LEFT JOIN {schema}.opening_hours USING (schedule_id)
    UNION ALL
    SELECT id, NULL, 0, NULL, true FROM {source}.ticket
)
SELECT ticket_id, {wait_sums} FROM measured GROUP BY ticket_id HAVING bool_or(is_ticket)
