SELECT 'history_orphan' AS rule_name, count(*) AS checked_rows, count(*) - count(id) AS bad_rows
FROM ticket_field_history LEFT JOIN ticket ON id = ticket_id
UNION ALL
SELECT 'history_repeat', count(*), count(*) - count(DISTINCT (ticket_id, field_name, value, updated, user_id))
FROM ticket_field_history
UNION ALL
SELECT 'history_bad_status', count(*), count(*) FILTER (
    field_name = 'status' AND value IN ('new', 'open', 'pending', 'hold', 'solved', 'closed') IS NOT TRUE
)
FROM ticket_field_history
UNION ALL
SELECT 'history_before_creation', count(*), count(*) FILTER (updated < created_at)
FROM ticket_field_history LEFT JOIN ticket ON id = ticket_id
UNION ALL
SELECT 'comment_repeat', count(*), count(*) - count(DISTINCT id) FROM ticket_comment
UNION ALL
SELECT 'comment_unknown_user', count(*), count(*) - count(u.id)
FROM ticket_comment LEFT JOIN helpdesk_user u ON u.id = user_id
UNION ALL
SELECT 'ticket_no_schedule', count(*), count(*) FILTER (id NOT IN (SELECT ticket_id FROM ticket_schedule)) FROM ticket
UNION ALL
SELECT 'assignment_unknown_schedule', count(*), count(*) FILTER (schedule_id NOT IN (SELECT id FROM business_schedule))
FROM ticket_schedule
UNION ALL
SELECT 'schedule_unknown_zone', count(*), count(*) - count(standard_offset)
FROM business_schedule LEFT JOIN time_zone USING (time_zone)
UNION ALL
SELECT 'event_unknown_policy', count(*), count(*) FILTER (
    sla_policy_id IN (SELECT sla_policy_id FROM sla_policy_metric_history) IS NOT TRUE
)
FROM sla_policy_event
