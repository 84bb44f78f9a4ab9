-- uses: sla_clock_starts
SELECT ticket_id, metric, business_hours, instance_id, sla_applied_at, target, sla_policy_id
FROM sla_clock_starts
WHERE target IS NOT NULL
