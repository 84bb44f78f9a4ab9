-- uses: sla_metric_by_ticket, sla_business_intervals, sla_pause_sessions
WITH entries AS (
    SELECT *, 1::BIGINT AS mult FROM sla_business_intervals
    UNION ALL
    SELECT i.* REPLACE (
        greatest(start_minute, date_sub('minute', start_of_week, pause_time)) AS start_minute,
        least(end_minute, date_sub('minute', start_of_week, resume_time)) AS end_minute
    ), -1
    FROM sla_business_intervals i JOIN sla_pause_sessions USING (ticket_id, metric)
    WHERE pause_time <= start_of_week + to_minutes(i.end_minute)
        AND resume_time >= start_of_week + to_minutes(i.start_minute)
)
SELECT
    ticket_id, metric, instance_id, week_number, start_of_week, start_minute, end_minute, mult,
    if(end_minute + 10080 * week_number > clock_minute, end_minute - greatest(start_minute, clock_minute), 0)
        AS counted_minutes,
    (target - sum(counted_minutes * mult) OVER in_order)::BIGINT AS time_left
FROM entries JOIN sla_metric_by_ticket USING (ticket_id, metric, instance_id)
WINDOW in_order AS (PARTITION BY ticket_id, metric, instance_id ORDER BY week_number, start_minute, mult)
