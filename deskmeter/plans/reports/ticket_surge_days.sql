WITH daily AS (
    SELECT coalesce(channel, '(none)') AS channel, created_at::DATE AS surge_date, count(*) AS ticket_count
    FROM ticket
    GROUP BY ALL
), compared AS (
    SELECT *, surge_date - 7 * unnest(range(1, 9))::INT AS earlier_date
    FROM daily
    WHERE surge_date >= (SELECT min(surge_date) + 56 FROM daily)
)
SELECT c.channel, c.surge_date, c.ticket_count, median(coalesce(e.ticket_count, 0))::DOUBLE AS baseline
FROM compared c LEFT JOIN daily e ON e.channel = c.channel AND e.surge_date = earlier_date
GROUP BY ALL
HAVING c.ticket_count >= 3 AND c.ticket_count > 2 * baseline
