-- uses: wait_times_multi
WITH waits AS (
    SELECT date_trunc('month', created_at)::DATE AS month_start, coalesce(channel, '(none)') AS channel, ticket_id,
        requester_wait_time_in_business_minutes AS wait_minutes
    FROM ticket JOIN wait_times_multi ON ticket_id = id
    WHERE wait_minutes > 0
)
SELECT
    month_start, channel,
    row_number() OVER (PARTITION BY month_start, channel ORDER BY wait_minutes DESC, ticket_id) AS wait_rank,
    ticket_id, wait_minutes,
    wait_minutes / sum(wait_minutes) OVER (PARTITION BY month_start, channel) AS wait_share
FROM waits
QUALIFY wait_rank <= 10
