-- uses: field_moves
SELECT
    came_from AS from_status,
    value AS to_status,
    count(*) AS move_count,
    count(DISTINCT ticket_id) AS ticket_count,
    avg(date_sub('second', came_at, updated)) AS mean_seconds,
    count(*) / sum(count(*)) OVER (PARTITION BY came_from) AS move_share
FROM field_moves
WHERE field_name = 'status' AND step > 1
GROUP BY came_from, value
