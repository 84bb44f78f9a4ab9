-- uses: exhausted_clocks, sla_pause_totals
SELECT
    ticket_id, c.metric, instance_id, sla_policy_id, schedule_id,
    sla_applied_at AS sla_start_time,
    CASE
        WHEN business_hours THEN exhausted
        ELSE sla_applied_at + to_minutes(target + if(c.metric = 'agent_work_time', coalesce(total_paused, 0), 0))
    END AS breach_time,
    target
FROM exhausted_clocks c LEFT JOIN sla_pause_totals USING (ticket_id, metric)
