-- uses: staff_replies
SELECT DISTINCT ON (t.id)
    t.id AS ticket_id,
    created_at,
    created AS replied_at,
    user_id AS replied_by,
    if(created < created_at, 0, (date_sub('second', created_at, created) + 30) // 60) AS reply_minutes
FROM ticket t LEFT JOIN staff_replies r ON r.ticket_id = t.id
ORDER BY t.id, created, r.id
