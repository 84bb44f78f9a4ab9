-- uses: sla_clock_starts
SELECT
    ticket_id, c.metric, instance_id, c.sla_policy_id, c.priority,
    c.target AS current_target,
    sla_policy_updated_at AS version_at,
    p.target AS applied_target,
    p.business_hours AS applied_business_hours,
    CASE WHEN p.target IS NOT NULL
        THEN p.target <> c.target OR (p.business_hours IS TRUE) <> (c.business_hours IS TRUE) END AS restated
FROM sla_clock_starts c
ASOF LEFT JOIN sla_policy_metric_history p
    ON p.sla_policy_id = c.sla_policy_id AND p.metric = c.metric AND p.priority = c.priority
    AND sla_applied_at >= sla_policy_updated_at
WHERE c.target IS NOT NULL
