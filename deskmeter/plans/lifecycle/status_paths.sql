-- uses: field_moves
WITH paths AS (
    SELECT string_agg(value, '>' ORDER BY step) AS status_path, date_sub('second', min(updated), max(updated)) AS lasts
    FROM field_moves
    WHERE field_name = 'status'
    GROUP BY ticket_id
)
SELECT
    status_path,
    count(*) AS ticket_count,
    count(*) / (SELECT count(*) FROM paths) AS ticket_share,
    avg(lasts) AS mean_seconds
FROM paths
GROUP BY status_path
HAVING count(*) >= 5
