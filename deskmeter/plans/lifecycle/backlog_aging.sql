-- uses: field_versions, staff_replies
WITH unsolved AS (
    SELECT id, created_at, s.value AS status, coalesce(p.value, '(none)') AS priority,
        date_sub('second', created_at, TIMESTAMP '2024-02-15') // 86400 AS age
    FROM ticket
    JOIN field_versions s ON s.ticket_id = id AND s.field_name = 'status' AND s.replaced IS NULL
    LEFT JOIN field_versions p ON p.ticket_id = id AND p.field_name = 'priority' AND p.replaced IS NULL
    WHERE s.value IN ('new', 'open', 'pending', 'hold')
)
SELECT
    status, priority,
    CASE
        WHEN age < 1 THEN '0' WHEN age < 7 THEN '1-6' WHEN age < 30 THEN '7-29' WHEN age < 90 THEN '30-89' ELSE '90+'
    END AS age_band,
    count(*) AS ticket_count,
    count(*) FILTER (id NOT IN (SELECT ticket_id FROM staff_replies)) AS unanswered_count,
    min(created_at) AS oldest_created_at
FROM unsolved
GROUP BY status, priority, age_band
