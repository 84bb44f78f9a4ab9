-- Public comments by agents and admins, copies included.
SELECT ticket_id, created, id, user_id
FROM ticket_comment
WHERE public AND user_id IN (SELECT id FROM helpdesk_user WHERE role IN ('agent', 'admin'))
