-- The counts that approx_active_tickets estimates.
WITH activity AS (
    SELECT updated::DATE AS active, ticket_id, user_id FROM ticket_field_history
    UNION
    SELECT created::DATE, ticket_id, user_id FROM ticket_comment
)
SELECT
    activity_date,
    count(DISTINCT ticket_id) FILTER (active = activity_date) AS tickets_1d,
    count(DISTINCT user_id) FILTER (active = activity_date) AS users_1d,
    count(DISTINCT ticket_id) AS tickets_28d,
    count(DISTINCT user_id) AS users_28d
FROM (SELECT DISTINCT active AS activity_date FROM activity)
JOIN activity ON active BETWEEN activity_date - 27 AND activity_date
GROUP BY ALL
