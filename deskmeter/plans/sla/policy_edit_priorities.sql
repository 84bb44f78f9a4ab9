SELECT
    sla_policy_id, edited_at,
    coalesce(value, '(none)') AS priority,
    count(*) FILTER (updated < edited_at) AS writes_before,
    count(*) FILTER (updated >= edited_at) AS writes_after,
    writes_before / nullif(sum(writes_before) OVER edit, 0) AS share_before,
    writes_after / nullif(sum(writes_after) OVER edit, 0) AS share_after
FROM (SELECT DISTINCT sla_policy_id, sla_policy_updated_at AS edited_at FROM sla_policy_metric_history)
JOIN ticket_field_history ON date_trunc('month', updated) = date_trunc('month', edited_at)
WHERE field_name = 'priority' AND edited_at <= TIMESTAMP '2024-02-15'
GROUP BY sla_policy_id, edited_at, priority
WINDOW edit AS (PARTITION BY sla_policy_id, edited_at)
