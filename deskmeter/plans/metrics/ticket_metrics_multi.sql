-- uses: ticket_milestones, reply_time_multi, first_resolution_multi, full_resolution_multi, wait_times_multi
SELECT *
FROM ticket_milestones
LEFT JOIN reply_time_multi USING (ticket_id)
LEFT JOIN first_resolution_multi USING (ticket_id)
LEFT JOIN full_resolution_multi USING (ticket_id)
LEFT JOIN wait_times_multi USING (ticket_id)
