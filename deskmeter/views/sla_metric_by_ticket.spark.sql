-- Each clock's first event, and its target under the newest policy version for the ticket's priority then.
WITH merged AS (
    SELECT /*+ BROADCAST(busy) */ *, if(busy_id IS NULL, NULL, unix_timestamp(at) div 3600) AS hour
    FROM (
        SELECT ticket_id, updated AS at, struct(updated, value) AS written, NULL AS event
        FROM {source}.ticket_field_history
        WHERE field_name = 'priority'
        UNION ALL
        SELECT ticket_id, time, NULL, struct(metric, instance_id, sla_policy_id) FROM {source}.sla_policy_event
    )
    LEFT JOIN {schema}.busy_tickets busy ON busy_id = ticket_id
    DISTRIBUTE BY ticket_id, hour
), hours AS (
    SELECT ticket_id, hour, lag(max(written)) IGNORE NULLS OVER (PARTITION BY ticket_id ORDER BY hour) AS written_before
    FROM merged
    WHERE hour IS NOT NULL
    GROUP BY ticket_id, hour
), prioritized AS (
    SELECT /*+ SHUFFLE_HASH(hours) */
        ticket_id, at, event.*,
        coalesce(max(written) OVER (PARTITION BY ticket_id, hour ORDER BY at), written_before).value AS priority
    FROM merged LEFT JOIN hours USING (ticket_id, hour)
), events AS (
    SELECT
        ticket_id, instance_id, sla_policy_id, priority, at,
        row_number() OVER (PARTITION BY ticket_id, e.metric, instance_id ORDER BY at, sla_policy_id NULLS LAST) AS turn,
        CASE
            WHEN e.metric = 'reply_time' AND instance_id = 1 THEN 'first_reply_time'
            WHEN e.metric = 'reply_time' AND instance_id > 1 THEN 'next_reply_time'
            ELSE e.metric
        END AS metric
    FROM prioritized e
    WHERE e.metric IS NOT NULL
), policies AS (
    SELECT sla_policy_id, metric, priority, max_by(struct(target, business_hours), sla_policy_updated_at) AS newest
    FROM {source}.sla_policy_metric_history
    GROUP BY sla_policy_id, metric, priority
)
SELECT ticket_id, metric, newest.business_hours, instance_id, at AS sla_applied_at, newest.target, sla_policy_id
FROM events JOIN policies USING (sla_policy_id, metric, priority)
WHERE turn = 1
