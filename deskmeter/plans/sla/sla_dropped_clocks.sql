-- uses: sla_clock_starts, sla_breach_times, first_schedules
SELECT
    ticket_id, metric, instance_id, sla_applied_at, sla_policy_id,
    CASE
        WHEN priority IS NULL THEN 'no_priority'
        WHEN target IS NULL THEN 'no_target'
        WHEN schedule_id IS NULL THEN 'no_assignment'
        WHEN schedule_id NOT IN (SELECT id FROM business_schedule) THEN 'unknown_schedule'
        WHEN schedule_id NOT IN (SELECT id FROM business_schedule JOIN time_zone USING (time_zone)) THEN 'unknown_zone'
        ELSE 'not_reached'
    END AS drop_reason
FROM sla_clock_starts
ANTI JOIN sla_breach_times USING (ticket_id, metric, instance_id)
LEFT JOIN first_schedules USING (ticket_id)
