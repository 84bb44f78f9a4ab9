-- uses: field_moves
WITH RECURSIVE handoffs AS (
    SELECT ticket_id, unnest([came_from, value]) AS assignee, unnest([value, came_from]) AS partner
    FROM field_moves
    WHERE field_name = 'assignee_id' AND step > 1
), links AS MATERIALIZED (
    SELECT assignee, partner FROM handoffs GROUP BY ALL HAVING count(DISTINCT ticket_id) >= 5
), reach AS (
    SELECT value AS assignee, value AS teammate FROM field_moves WHERE field_name = 'assignee_id'
    UNION
    SELECT r.assignee, partner FROM reach r JOIN links l ON l.assignee = teammate
)
SELECT
    assignee,
    min(teammate) AS team_id,
    count(*) AS team_size,
    (SELECT count(*) FROM links l WHERE l.assignee = r.assignee) AS partner_count
FROM reach r
GROUP BY assignee
