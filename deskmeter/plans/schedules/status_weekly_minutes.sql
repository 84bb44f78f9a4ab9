-- uses: status_schedule_slices
WITH repeated AS (
    SELECT *, unnest(range(calendar_minutes // 10080 + 3)) AS k
    FROM status_schedule_slices
    WHERE status IN ('new', 'open', 'pending', 'hold')
), pieces AS (
    SELECT
        ticket_id, schedule_id, status,
        slice_start::DATE + (7 * k - dayofweek(slice_start))::INT AS week_start,
        greatest(start_minute, 10080 * k) - 10080 * k AS begins,
        least(start_minute + calendar_minutes, 10080 * (k + 1)) - 10080 * k AS ends
    FROM repeated
    WHERE begins < ends
)
SELECT
    week_start, schedule_id, status,
    count(DISTINCT ticket_id) AS ticket_count,
    sum(ends - begins)::BIGINT AS calendar_minutes,
    coalesce(sum((
        SELECT sum(greatest(least(ends, end_time_utc) - greatest(begins, start_time_utc), 0))
        FROM business_schedule
        WHERE id = schedule_id
    )), 0)::BIGINT AS business_minutes
FROM pieces
GROUP BY week_start, schedule_id, status
