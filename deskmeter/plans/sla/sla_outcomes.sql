-- uses: sla_breach_times, staff_replies
WITH fulfilled AS (
    SELECT
        ticket_id, metric, instance_id, sla_policy_id, sla_start_time, breach_time,
        CASE
            WHEN metric IN ('first_reply_time', 'next_reply_time') THEN (
                SELECT min(created) FROM staff_replies r WHERE r.ticket_id = b.ticket_id AND created >= sla_start_time
            )
            ELSE (
                SELECT min(updated) FROM ticket_field_history h
                WHERE h.ticket_id = b.ticket_id AND updated >= sla_start_time
                    AND field_name = 'status' AND value IN ('solved', 'closed')
            )
        END AS fulfilled_at
    FROM sla_breach_times b
    WHERE metric <> 'periodic_update_time'
)
SELECT
    *,
    CASE
        WHEN fulfilled_at <= breach_time THEN 'achieved'
        WHEN fulfilled_at IS NOT NULL OR breach_time < TIMESTAMP '2024-02-15' THEN 'breached'
        ELSE 'active'
    END AS outcome,
    CASE WHEN outcome = 'breached'
        THEN date_sub('minute', breach_time, coalesce(fulfilled_at, TIMESTAMP '2024-02-15')) END AS minutes_late
FROM fulfilled
