WITH arrivals AS (
    SELECT id AS ticket_id, synced_at FROM ticket
    UNION ALL SELECT ticket_id, synced_at FROM ticket_field_history
    UNION ALL SELECT ticket_id, synced_at FROM ticket_comment
    UNION ALL SELECT ticket_id, synced_at FROM ticket_schedule
    UNION ALL SELECT ticket_id, synced_at FROM sla_policy_event
)
SELECT
    a.ticket_id,
    a.ticket_id IN (SELECT id FROM ticket) AS in_ticket,
    (SELECT count(*) FROM ticket_field_history t WHERE t.ticket_id = a.ticket_id) AS history_rows,
    (SELECT count(*) FROM ticket_comment t WHERE t.ticket_id = a.ticket_id) AS comment_rows,
    (SELECT count(*) FROM ticket_schedule t WHERE t.ticket_id = a.ticket_id) AS assignment_rows,
    (SELECT count(*) FROM sla_policy_event t WHERE t.ticket_id = a.ticket_id) AS event_rows,
    (SELECT count(*) FROM ticket_field_history t WHERE t.ticket_id = a.ticket_id AND field_name = 'status')
        AS status_rows,
    last_synced_at
FROM (SELECT ticket_id, max(synced_at) AS last_synced_at FROM arrivals GROUP BY ticket_id) a
