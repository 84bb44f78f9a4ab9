-- uses: field_moves
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT came_from AS giver, value AS taker, count(DISTINCT ticket_id) AS weight
    FROM field_moves
    WHERE field_name = 'assignee_id' AND step > 1
    GROUP BY ALL
), agents AS MATERIALIZED (
    SELECT
        assignee,
        count(*) OVER () AS n,
        (SELECT coalesce(sum(weight), 0) FROM edges WHERE taker = assignee)::BIGINT AS weight_in,
        (SELECT coalesce(sum(weight), 0) FROM edges WHERE giver = assignee)::BIGINT AS weight_out
    FROM (SELECT DISTINCT value AS assignee FROM field_moves WHERE field_name = 'assignee_id')
), scores AS (
    SELECT *, 0 AS iteration, 1 / n AS score FROM agents
    UNION ALL
    SELECT assignee, n, weight_in, weight_out, iteration + 1, 0.15 / n + 0.85 * (
        (SELECT coalesce(sum(score), 0) FROM scores WHERE weight_out = 0) / n + coalesce(received, 0)
    )
    FROM scores LEFT JOIN (
        SELECT taker, sum(score * weight / weight_out) AS received
        FROM edges JOIN scores ON assignee = giver
        GROUP BY taker
    ) ON taker = assignee
    WHERE iteration < 20
)
SELECT assignee, score, weight_in, weight_out FROM scores WHERE iteration = 20
