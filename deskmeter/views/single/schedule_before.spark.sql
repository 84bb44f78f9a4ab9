-- The schedule assigned last strictly before an event, and all of them in a tie.
SELECT ticket_id, schedule_id
FROM (
    SELECT ticket_id, schedule_id, rank() OVER (PARTITION BY ticket_id ORDER BY max(created_at) DESC) AS recency
    FROM {source}.ticket_schedule JOIN {schema}.{events} USING (ticket_id)
    WHERE created_at < {event}
    GROUP BY ticket_id, schedule_id
)
WHERE recency = 1
