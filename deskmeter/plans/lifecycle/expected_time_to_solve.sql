-- uses: field_moves, group_stretches
WITH RECURSIVE states AS (
    SELECT ticket_id, step, updated, group_id, value AS status
    FROM field_moves JOIN group_stretches USING (ticket_id)
    WHERE field_name = 'status' AND held_from <= updated AND updated < held_to
), moves AS MATERIALIZED (
    SELECT a.group_id, a.status, b.group_id AS next_group, b.status AS next_status,
        date_sub('second', a.updated, b.updated) AS lasts
    FROM states a JOIN states b ON b.ticket_id = a.ticket_id AND b.step = a.step + 1
    WHERE a.status NOT IN ('solved', 'closed')
), estimates AS (
    SELECT 1 AS iteration, group_id, status, count(*) AS move_count, avg(lasts) AS expected_seconds
    FROM moves
    GROUP BY group_id, status
    UNION ALL
    SELECT (SELECT max(iteration) + 1 FROM estimates), m.group_id, m.status, count(*),
        avg(lasts + coalesce(expected_seconds, 0))
    FROM moves m LEFT JOIN estimates e ON e.group_id = next_group AND e.status = next_status
    WHERE (SELECT max(iteration) FROM estimates) < 50
    GROUP BY m.group_id, m.status
)
SELECT * EXCLUDE (iteration) FROM estimates WHERE iteration = 50
