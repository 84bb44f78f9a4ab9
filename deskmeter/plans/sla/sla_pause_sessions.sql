-- Consecutive pausing rows keep the same difference between their two row numbers.
-- uses: field_versions, sla_metric_by_ticket
WITH statuses AS (
    SELECT *, max(updated) FILTER (value NOT IN ('solved', 'closed')) OVER (PARTITION BY ticket_id) AS last_unsolved
    FROM field_versions
    WHERE field_name = 'status'
), pausing AS (
    SELECT *, version_number - row_number() OVER (PARTITION BY ticket_id, metric ORDER BY version_number) AS run
    FROM statuses JOIN (SELECT DISTINCT ticket_id, metric FROM sla_metric_by_ticket) USING (ticket_id)
    WHERE CASE metric
        WHEN 'requester_wait_time' THEN value = 'pending'
        WHEN 'agent_work_time' THEN value IN ('pending', 'hold') OR value = 'solved' AND updated < last_unsolved
    END
)
SELECT DISTINCT
    ticket_id, metric,
    min(updated) AS pause_time,
    max(coalesce(replaced, TIMESTAMP '2999-12-31 23:59:59')) AS resume_time
FROM pausing
GROUP BY ticket_id, metric, run
