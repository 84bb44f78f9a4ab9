-- The tickets that resolution_time_estimate scores, with their true minutes.
SELECT ticket_id, (greatest(min(date_sub('second', created_at, updated)), 0) + 30) // 60 AS actual_minutes
FROM ticket JOIN ticket_field_history ON ticket_id = id
WHERE value = 'solved' AND created_at >= TIMESTAMP '2023-11-01'
GROUP BY ALL
