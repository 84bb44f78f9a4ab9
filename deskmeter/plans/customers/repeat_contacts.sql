WITH solves AS (
    SELECT ticket_id, min(updated) AS solved_at
    FROM ticket_field_history
    WHERE field_name = 'status' AND value = 'solved'
    GROUP BY ticket_id
), pairs AS (
    SELECT
        t.id, t.requester_id, o.id AS other_id, o.created_at AS other_at,
        date_sub('second', o.created_at, t.created_at) BETWEEN 1 AND 604800 AS created_recently,
        o.id <> t.id AND date_sub('second', solved_at, t.created_at) BETWEEN 1 AND 604800 AS solved_recently
    FROM ticket t JOIN ticket o USING (requester_id) LEFT JOIN solves ON ticket_id = o.id
)
SELECT
    id AS ticket_id, requester_id,
    count(*) FILTER (created_recently) AS recent_tickets,
    last(other_id ORDER BY other_at, other_id) FILTER (created_recently) AS previous_ticket_id,
    count(*) FILTER (solved_recently) AS recent_solves
FROM pairs
GROUP BY id, requester_id
