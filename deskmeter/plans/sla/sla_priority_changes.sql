-- uses: fulfilled_clocks
WITH settled AS (
    SELECT ticket_id, updated AS changed_at, max(value) AS new_priority
    FROM ticket_field_history WHERE field_name = 'priority' GROUP BY ALL
), changes AS (
    SELECT *, lag(new_priority) OVER in_order AS old_priority
    FROM settled
    WINDOW in_order AS (PARTITION BY ticket_id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order > 1 AND new_priority IS DISTINCT FROM old_priority
), newest AS (
    SELECT DISTINCT ON (sla_policy_id, metric, priority)
        sla_policy_id, metric, priority AS new_priority, target AS new_target, business_hours AS new_business_hours
    FROM sla_policy_metric_history
    ORDER BY sla_policy_id, metric, priority, sla_policy_updated_at DESC
)
SELECT
    ticket_id, metric, instance_id, changed_at, sla_policy_id, sla_applied_at, target, old_priority, new_priority,
    new_target, new_business_hours, fulfilled_at IS NULL AS still_running
FROM fulfilled_clocks JOIN changes USING (ticket_id) LEFT JOIN newest USING (sla_policy_id, metric, new_priority)
WHERE changed_at > sla_applied_at AND changed_at < coalesce(fulfilled_at, 'infinity')
