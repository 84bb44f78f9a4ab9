-- uses: stream_history_ingest
WITH gaps AS (
    SELECT *, date_sub('second', lag(updated) OVER (PARTITION BY ticket_id ORDER BY updated), updated) AS idle
    FROM stream_history_ingest
), numbered AS (
    SELECT *, count(*) FILTER (idle > 600) OVER (PARTITION BY ticket_id ORDER BY updated) AS burst FROM gaps
)
SELECT
    ticket_id,
    min(updated) AS burst_start,
    max(updated) AS burst_end,
    count(*) AS change_count,
    count(DISTINCT user_id) AS user_count
FROM numbered
GROUP BY ticket_id, burst
HAVING count(*) >= 10
