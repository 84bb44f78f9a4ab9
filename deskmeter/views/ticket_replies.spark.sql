-- The number of public comments by staff, and the time of the first, for each ticket that has one.
SELECT ticket_id, count(*) AS replies, min(created) AS replied_at
FROM {source}.ticket_comment
WHERE public AND user_id IN (SELECT id FROM {source}.helpdesk_user WHERE role IN ('agent', 'admin'))
GROUP BY ticket_id
