-- Every group's backlog at each instant at which a ticket enters or leaves it, and at the start of every week.
-- uses: field_versions, group_stretches
WITH stays AS (
    SELECT group_id, greatest(updated, held_from) AS since, least(replaced, held_to) AS until
    FROM field_versions JOIN group_stretches USING (ticket_id)
    WHERE field_name = 'status' AND value IN ('new', 'open', 'pending', 'hold') AND since < until
), steps AS (
    SELECT group_id, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM stays
    UNION ALL
    SELECT group_id, unnest(generate_series(begun - dayofweek(begun)::INT, DATE '2024-02-15', INTERVAL 7 DAY)), 0
    FROM (SELECT group_id, min(since)::DATE AS begun FROM stays GROUP BY group_id)
), levels AS (
    SELECT
        group_id, moment,
        moment::DATE - dayofweek(moment)::INT AS week_start,
        (sum(sum(step)) OVER (PARTITION BY group_id ORDER BY moment))::BIGINT AS backlog
    FROM steps
    WHERE moment <= TIMESTAMP '2024-02-15'
    GROUP BY group_id, moment
), weekly AS (
    SELECT
        group_id, week_start,
        arg_min(backlog, moment) AS opening_backlog,
        max(backlog) AS peak_backlog,
        opening_backlog + greatest((opening_backlog + 9) // 10, 1) AS backlog_limit
    FROM levels
    GROUP BY group_id, week_start
    HAVING peak_backlog > 0
), crossings AS (
    SELECT *, (
        SELECT min(moment) FROM levels l
        WHERE l.group_id = w.group_id AND l.week_start = w.week_start AND backlog >= backlog_limit
    ) AS crossed_at
    FROM weekly w
)
SELECT *, (
    SELECT min(moment) FROM levels l
    WHERE l.group_id = c.group_id AND moment > crossed_at AND backlog <= opening_backlog
) AS cleared_at
FROM crossings c
