-- uses: sla_metric_by_ticket
SELECT * FROM sla_metric_by_ticket
