-- Every clock that has a target and can be fulfilled, with the instant at which it was.
-- uses: sla_clock_starts, staff_replies
SELECT
    *,
    CASE
        WHEN metric IN ('first_reply_time', 'next_reply_time') THEN (
            SELECT min(created) FROM staff_replies r WHERE r.ticket_id = c.ticket_id AND created >= sla_applied_at
        )
        ELSE (
            SELECT min(updated) FROM ticket_field_history h
            WHERE h.ticket_id = c.ticket_id AND updated >= sla_applied_at
                AND field_name = 'status' AND value IN ('solved', 'closed')
        )
    END AS fulfilled_at
FROM sla_clock_starts c
WHERE target IS NOT NULL AND metric <> 'periodic_update_time'
