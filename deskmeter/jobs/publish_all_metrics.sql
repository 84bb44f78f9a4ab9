-- uses: ticket_metrics_multi, sla_response_time_targets
SELECT 'reply_time' AS table_name, count(*) AS row_count, count(DISTINCT ticket_id) AS ticket_count
FROM reply_time_multi
UNION ALL SELECT 'first_resolution_time', count(*), count(DISTINCT ticket_id) FROM first_resolution_multi
UNION ALL SELECT 'full_resolution_time', count(*), count(DISTINCT ticket_id) FROM full_resolution_multi
UNION ALL SELECT 'wait_times', count(*), count(DISTINCT ticket_id) FROM wait_times_multi
UNION ALL SELECT 'ticket_metrics', count(*), count(DISTINCT ticket_id) FROM ticket_metrics_multi
UNION ALL SELECT 'sla_metric_by_ticket', count(*), count(DISTINCT ticket_id) FROM sla_metric_by_ticket
UNION ALL SELECT 'sla_response_time_targets', count(*), count(DISTINCT ticket_id) FROM sla_response_time_targets
