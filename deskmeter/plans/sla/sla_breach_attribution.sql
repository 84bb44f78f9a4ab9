-- uses: sla_outcomes, group_stretches
SELECT
    ticket_id, metric, instance_id, group_id,
    sum(date_sub('second', greatest(held_from, sla_start_time), least(held_to, breach_time)))::BIGINT AS held_seconds,
    held_seconds / date_sub('second', sla_start_time, breach_time) AS held_share,
    max(held_to) >= breach_time AS held_last
FROM sla_outcomes JOIN group_stretches USING (ticket_id)
WHERE outcome = 'breached' AND greatest(held_from, sla_start_time) < least(held_to, breach_time)
GROUP BY ticket_id, metric, instance_id, group_id, sla_start_time, breach_time
