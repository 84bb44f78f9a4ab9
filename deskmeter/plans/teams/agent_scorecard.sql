-- uses: staff_replies
WITH solves AS (
    SELECT DISTINCT ticket_id, updated, user_id
    FROM ticket_field_history
    WHERE field_name = 'status' AND value = 'solved'
), actions AS (
    SELECT DISTINCT id, user_id, created AS done, public FROM ticket_comment
    UNION ALL BY NAME
    SELECT
        user_id,
        updated AS done,
        (SELECT count(DISTINCT id) FROM staff_replies r WHERE r.ticket_id = s.ticket_id AND created <= updated)
            AS replies,
        EXISTS (
            SELECT 1 FROM ticket_field_history h
            WHERE h.ticket_id = s.ticket_id AND field_name = 'status' AND value = 'open'
                AND h.updated > s.updated AND h.updated <= s.updated + INTERVAL 7 DAY
        ) AS reopened
    FROM solves s
)
SELECT
    user_id,
    date_trunc('month', done)::DATE AS month_start,
    count(*) FILTER (public) AS public_replies,
    count(*) FILTER (NOT public) AS private_notes,
    count(replies) AS solves,
    count(*) FILTER (replies = 1) AS one_touch_solves,
    count(*) FILTER (reopened) AS reopened_solves
FROM actions
WHERE user_id IN (SELECT id FROM helpdesk_user WHERE role IN ('agent', 'admin'))
GROUP BY ALL
