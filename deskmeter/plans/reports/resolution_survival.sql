-- uses: ticket_events
WITH hourly AS (
    SELECT
        coalesce(channel, '(none)') AS channel,
        greatest(date_sub('hour', created_at, coalesce(event_at, TIMESTAMP '2024-02-15')), 0) AS age_hours,
        count(event_at) AS solved_count,
        count(*) - count(event_at) AS censored_count
    FROM ticket LEFT JOIN ticket_events ON ticket_id = id AND event_name = 'first_solve'
    GROUP BY ALL
), risks AS (
    SELECT
        channel, age_hours,
        (sum(solved_count + censored_count) OVER (PARTITION BY channel ORDER BY age_hours DESC))::BIGINT AS at_risk,
        solved_count, censored_count
    FROM hourly
)
SELECT *, product(1 - solved_count / at_risk) OVER (PARTITION BY channel ORDER BY age_hours) AS survival FROM risks
