-- uses: first_schedules
WITH arrivals AS (
    SELECT schedule_id, created_at + to_hours(coalesce(daylight_offset, standard_offset)) AS local_at
    FROM ticket
    JOIN first_schedules ON ticket_id = id
    JOIN (SELECT DISTINCT id AS schedule_id, time_zone FROM business_schedule) USING (schedule_id)
    JOIN time_zone z USING (time_zone)
    LEFT JOIN daylight_time d
        ON d.time_zone = z.time_zone AND daylight_start <= created_at AND created_at < daylight_end
)
SELECT
    schedule_id,
    dayofweek(local_at) AS local_weekday,
    hour(local_at) AS local_hour,
    count(*) AS ticket_count,
    count(*) FILTER (id IS NULL) AS outside_count
FROM arrivals
LEFT JOIN business_schedule ON id = schedule_id
    AND 1440 * dayofweek(local_at) + 60 * hour(local_at) + minute(local_at) BETWEEN start_time AND end_time - 1
GROUP BY ALL
