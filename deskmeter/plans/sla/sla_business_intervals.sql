-- uses: sla_metric_by_ticket, sla_pause_totals, first_schedules
WITH openings AS (
    SELECT *, id AS schedule_id, (sum(end_time_utc - start_time_utc) OVER (PARTITION BY id))::BIGINT AS weekly
    FROM business_schedule JOIN time_zone USING (time_zone)
), laid_out AS (
    SELECT *, unnest(range((2 * (target + coalesce(total_paused, 0)) + weekly) // (2 * weekly) + 2)) AS week_number
    FROM sla_metric_by_ticket
    JOIN first_schedules USING (ticket_id)
    JOIN openings USING (schedule_id)
    LEFT JOIN sla_pause_totals USING (ticket_id, metric)
), dated AS (
    SELECT *, sla_applied_at::DATE + to_days((7 * week_number - dayofweek(sla_applied_at))::INT) AS start_of_week
    FROM laid_out
)
SELECT
    ticket_id, metric, instance_id, schedule_id, week_number, start_of_week,
    coalesce(daylight_offset, standard_offset) AS time_offset,
    start_time - 60 * time_offset AS start_minute,
    end_time - 60 * time_offset AS end_minute,
    greatest(start_minute, date_sub('minute', start_of_week, sla_applied_at)) AS clock_minute
FROM dated
LEFT JOIN daylight_time d
    ON d.time_zone = dated.time_zone AND start_of_week + INTERVAL 1 DAY BETWEEN daylight_start AND daylight_end
