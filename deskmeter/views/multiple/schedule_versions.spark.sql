-- Each ticket's distinct assignments, with the interval in which they held.
WITH assigned AS (
    SELECT /*+ BROADCAST(busy) */ DISTINCT
        ticket_id, if(busy_id IS NULL, NULL, unix_timestamp(created_at) div 3600) AS hour, created_at AS at, schedule_id
    FROM {source}.ticket_schedule LEFT JOIN {schema}.busy_tickets busy ON busy_id = ticket_id
    DISTRIBUTE BY ticket_id, hour
), hours AS (
    SELECT ticket_id, hour, lead(min(at)) OVER (PARTITION BY ticket_id ORDER BY hour) AS first_after
    FROM assigned
    WHERE hour IS NOT NULL
    GROUP BY ticket_id, hour
)
SELECT /*+ SHUFFLE_HASH(hours) */
    ticket_id, schedule_id,
    at AS valid_from,
    coalesce(lead(at) OVER (PARTITION BY ticket_id, hour ORDER BY at, schedule_id), first_after, {end_of_time})
        AS valid_until
FROM assigned LEFT JOIN hours USING (ticket_id, hour)
