-- uses: field_validity_intervals, wait_weights
WITH seen AS (
    SELECT *, unnest(generate_series(date_trunc('month', valid_from), TIMESTAMP '2024-02-15', INTERVAL 1 MONTH))
        AS taken
    FROM field_validity_intervals LEFT JOIN wait_weights ON status = value
    WHERE field_name = 'status'
), measured AS (
    SELECT *, date_sub('second', valid_from, least(valid_until, taken)) AS lasts FROM seen WHERE valid_from <= taken
)
SELECT
    taken::DATE AS snapshot_date,
    ticket_id,
    max(status) FILTER (valid_until > taken) AS status,
    sum(agent_wait * lasts)::BIGINT AS agent_wait_seconds,
    sum(requester_wait * lasts)::BIGINT AS requester_wait_seconds,
    sum(on_hold * lasts)::BIGINT AS on_hold_seconds
FROM measured
GROUP BY taken, ticket_id
HAVING count(measured.status) FILTER (valid_until > taken) > 0
