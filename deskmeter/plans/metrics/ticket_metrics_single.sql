-- uses: ticket_milestones, reply_time_single, first_resolution_single, full_resolution_single, wait_times_single
SELECT *
FROM ticket_milestones
LEFT JOIN reply_time_single USING (ticket_id)
LEFT JOIN first_resolution_single USING (ticket_id)
LEFT JOIN full_resolution_single USING (ticket_id)
LEFT JOIN wait_times_single USING (ticket_id)
