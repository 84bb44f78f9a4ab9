-- The clocks whose ledger runs out, and when.
-- uses: sla_metric_by_ticket, sla_time_left, first_schedules
SELECT c.*, schedule_id, min(start_of_week + to_minutes(end_minute + time_left)) AS exhausted
FROM sla_metric_by_ticket c
JOIN sla_time_left USING (ticket_id, metric, instance_id)
JOIN first_schedules USING (ticket_id)
WHERE time_left <= 0
GROUP BY ALL
