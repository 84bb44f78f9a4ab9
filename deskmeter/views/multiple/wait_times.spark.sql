-- Wait minutes, with each stretch of a status measured by the schedule then in force.
WITH changes AS (
    SELECT /*+ BROADCAST(busy) */ *, if(busy_id IS NULL, NULL, unix_timestamp(at) div 3600) AS hour
    FROM (
        SELECT ticket_id, updated AS at, struct(updated, value) AS status, NULL AS schedule
        FROM {source}.ticket_field_history
        WHERE field_name = 'status'
        UNION ALL
        SELECT ticket_id, created_at, NULL, struct(created_at, schedule_id) FROM {source}.ticket_schedule
    )
    LEFT JOIN {schema}.busy_tickets busy ON busy_id = ticket_id
    DISTRIBUTE BY ticket_id, hour
), hours AS (
    SELECT
        ticket_id, hour,
        lag(max(status)) IGNORE NULLS OVER by_hour AS status_before,
        lag(max(schedule)) IGNORE NULLS OVER by_hour AS schedule_before,
        lead(min(at)) OVER by_hour AS first_after
    FROM changes
    WHERE hour IS NOT NULL
    GROUP BY ticket_id, hour
    WINDOW by_hour AS (PARTITION BY ticket_id ORDER BY hour)
), held AS (
    SELECT /*+ SHUFFLE_HASH(hours) */
        ticket_id, at,
        least(lead(at) OVER in_hour, first_after, {as_of}) AS until,
        coalesce(max(status) OVER in_hour, status_before) AS status,
        coalesce(max(schedule) OVER in_hour, schedule_before) AS schedule
    FROM changes LEFT JOIN hours USING (ticket_id, hour)
    WINDOW in_hour AS (PARTITION BY ticket_id, hour ORDER BY at)
), slices AS (
    SELECT
        ticket_id, status.value AS status, schedule.schedule_id,
        {schema}.minutes_from_week_start(at) AS begins,
        {schema}.rounded_minutes(at, until) AS calendar
    FROM held
    WHERE status IS NOT NULL AND schedule IS NOT NULL AND at < until
), measured AS (
    SELECT ticket_id, status, calendar, {schema}.business_minutes(shifts, begins, calendar) AS business
    FROM slices LEFT JOIN {schema}.opening_hours USING (schedule_id)
)
SELECT ticket_id, {wait_sums} FROM measured GROUP BY ticket_id
