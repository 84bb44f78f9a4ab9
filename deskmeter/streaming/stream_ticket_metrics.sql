-- uses: ticket_metrics_multi
SELECT * FROM ticket_metrics_multi
