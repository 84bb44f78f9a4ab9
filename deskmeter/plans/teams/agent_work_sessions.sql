WITH actions AS (
    SELECT user_id, ticket_id, updated AS done FROM ticket_field_history
    UNION
    SELECT user_id, ticket_id, created FROM ticket_comment
), gaps AS (
    SELECT *, date_sub('second', lag(done) OVER (PARTITION BY user_id ORDER BY done), done) AS idle
    FROM actions
    WHERE user_id IN (SELECT id FROM helpdesk_user WHERE role IN ('agent', 'admin'))
), numbered AS (
    SELECT *, count(*) FILTER (idle > 1800) OVER (PARTITION BY user_id ORDER BY done) AS session_number FROM gaps
)
SELECT
    user_id,
    min(done) AS session_start,
    max(done) AS session_end,
    count(*) AS action_count,
    count(DISTINCT ticket_id) AS ticket_count
FROM numbered
GROUP BY user_id, session_number
