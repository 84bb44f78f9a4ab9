-- The open minutes are counted one by one: each comes round once a week.
-- uses: status_schedule_slices
WITH open_minutes AS (
    SELECT DISTINCT id, unnest(range(greatest(start_time_utc, 0), least(end_time_utc, 10080))) AS open_minute
    FROM business_schedule
), readings AS (
    SELECT
        id, position,
        count(open_minute) OVER (PARTITION BY id ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS so_far,
        count(open_minute) OVER (PARTITION BY id) AS weekly
    FROM (SELECT DISTINCT id, unnest(range(10081)) AS position FROM business_schedule)
    LEFT JOIN (SELECT *, open_minute AS position FROM open_minutes) USING (id, position)
)
SELECT
    ticket_id, schedule_id,
    sum(calendar_minutes)::BIGINT AS calendar_minutes,
    sum(business_minutes)::BIGINT AS shift_minutes,
    coalesce(sum((start_minute + calendar_minutes) // 10080 * b.weekly + b.so_far - a.so_far), 0)::BIGINT
        AS open_minutes
FROM status_schedule_slices
LEFT JOIN readings a ON a.id = schedule_id AND a.position = start_minute
LEFT JOIN readings b ON b.id = schedule_id AND b.position = (start_minute + calendar_minutes) % 10080
WHERE status IN ('new', 'open', 'pending', 'hold')
GROUP BY ticket_id, schedule_id
