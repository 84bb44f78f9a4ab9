-- uses: reopen_cycles
SELECT
    ticket_id,
    count(*) AS reopens,
    max(reopened_at) FILTER (reopen_number = 2) AS alert_at,
    max(reopened_at) AS last_reopened_at
FROM reopen_cycles
GROUP BY ticket_id
HAVING count(*) >= 2
