-- uses: sla_breach_times, sla_due_times_precise
SELECT
    ticket_id, metric, instance_id, sla_policy_id, breach_time, due_at,
    date_sub('minute', due_at, breach_time) AS drift_minutes
FROM sla_breach_times JOIN sla_due_times_precise USING (ticket_id, metric, instance_id)
WHERE drift_minutes IS DISTINCT FROM 0
