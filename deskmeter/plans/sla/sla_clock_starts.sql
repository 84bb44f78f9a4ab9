-- Every clock, with the priority and target that it has, if any.
-- uses: field_versions
WITH firsts AS (
    SELECT DISTINCT ON (ticket_id, metric, instance_id) *
    FROM sla_policy_event
    ORDER BY ticket_id, metric, instance_id, time, sla_policy_id NULLS LAST
), started AS (
    SELECT
        e.ticket_id,
        if(metric = 'reply_time' AND instance_id >= 1, if(instance_id = 1, 'first_', 'next_'), '') || metric AS metric,
        instance_id, time AS sla_applied_at, sla_policy_id, value AS priority
    FROM firsts e
    LEFT JOIN field_versions f ON f.ticket_id = e.ticket_id AND field_name = 'priority'
        AND updated <= time AND time < coalesce(replaced, 'infinity')
), newest AS (
    SELECT DISTINCT ON (sla_policy_id, metric, priority) *
    FROM sla_policy_metric_history
    ORDER BY sla_policy_id, metric, priority, sla_policy_updated_at DESC
)
SELECT started.*, target, business_hours FROM started LEFT JOIN newest USING (sla_policy_id, metric, priority)
