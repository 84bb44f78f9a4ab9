-- uses: field_moves
SELECT
    date_trunc('month', updated)::DATE AS month_start,
    came_from AS from_group,
    value AS to_group,
    count(*) AS transfer_count,
    count(DISTINCT ticket_id) AS ticket_count,
    count(*) FILTER (goes_to = came_from) AS bounce_count,
    avg(date_sub('second', came_at, updated)) AS mean_stay_seconds
FROM field_moves
WHERE field_name = 'group_id' AND step > 1
GROUP BY ALL
