-- The clocks that reply_breach_risk scores, with their true outcome.
-- uses: sla_outcomes
SELECT ticket_id, sla_start_time, outcome = 'breached' AS breached
FROM sla_outcomes
WHERE metric = 'first_reply_time' AND outcome <> 'active' AND sla_start_time >= TIMESTAMP '2023-11-01'
