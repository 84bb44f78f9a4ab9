-- uses: sla_outcomes
SELECT ticket_id, metric, instance_id, breach_time, fulfilled_at AS replied_at
FROM sla_outcomes
WHERE metric IN ('first_reply_time', 'next_reply_time')
    AND outcome = 'breached'
    AND breach_time < TIMESTAMP '2024-02-15'
