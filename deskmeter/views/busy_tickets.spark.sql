-- The tickets with too many rows for one task. Other views order their rows hour by hour and carry the state from one
-- hour to the next, while all other tickets have no `hour`. Results are the same whichever tickets are listed.
WITH events AS (
    SELECT ticket_id FROM {source}.ticket_field_history
    UNION ALL
    SELECT ticket_id FROM {source}.ticket_schedule
    UNION ALL
    SELECT ticket_id FROM {source}.sla_policy_event
)
SELECT ticket_id AS busy_id
FROM (SELECT ticket_id, count(*) AS row_count FROM events GROUP BY ticket_id)
WHERE row_count >= {busy_rows}
ORDER BY row_count DESC, ticket_id
LIMIT {most_busy_tickets}
