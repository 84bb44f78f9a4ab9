-- uses: measured_slices, wait_weights
SELECT
    ticket_id,
    sum(calendar_minutes * coalesce(agent_wait, 0))::BIGINT AS agent_wait_time_in_calendar_minutes,
    sum(business_minutes * coalesce(agent_wait, 0))::BIGINT AS agent_wait_time_in_business_minutes,
    sum(calendar_minutes * coalesce(requester_wait, 0))::BIGINT AS requester_wait_time_in_calendar_minutes,
    sum(business_minutes * coalesce(requester_wait, 0))::BIGINT AS requester_wait_time_in_business_minutes,
    sum(calendar_minutes * coalesce(on_hold, 0))::BIGINT AS on_hold_time_in_calendar_minutes,
    sum(business_minutes * coalesce(on_hold, 0))::BIGINT AS on_hold_time_in_business_minutes
FROM measured_slices LEFT JOIN wait_weights USING (status)
GROUP BY ticket_id
