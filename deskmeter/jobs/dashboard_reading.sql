-- Some ticket metrics, beside the number of each ticket's breach times and the last of them.
-- uses: ticket_metrics_multi, sla_response_time_targets
SELECT
    ticket_id, reopens, replies, solved_at,
    reply_time_in_business_minutes, first_resolution_time_in_business_minutes, full_resolution_time_in_business_minutes,
    requester_wait_time_in_calendar_minutes, requester_wait_time_in_business_minutes,
    count(metric) AS deadline_count,
    max(breach_time) AS last_breach_time
FROM ticket_metrics_multi LEFT JOIN sla_response_time_targets USING (ticket_id)
GROUP BY ALL
