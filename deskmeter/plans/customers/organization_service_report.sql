-- uses: ticket_metrics_multi, sla_outcomes
SELECT
    organization_id,
    date_trunc('month', created_at)::DATE AS month_start,
    count(*) AS ticket_count,
    count(solved_at) AS solved_count,
    count(*) FILTER (reopens > 0) AS reopened_count,
    avg(reply_time_in_business_minutes) AS mean_reply_minutes,
    avg(full_resolution_time_in_business_minutes) AS mean_resolution_minutes,
    count(*) FILTER (t.id IN (SELECT ticket_id FROM sla_outcomes WHERE outcome = 'breached')) AS breached_count
FROM ticket t JOIN helpdesk_user u ON u.id = requester_id JOIN ticket_metrics_multi ON ticket_id = t.id
WHERE organization_id IS NOT NULL
GROUP BY organization_id, month_start
