-- The load can only peak when a ticket is taken on, so it is counted at each such instant.
-- uses: field_validity_intervals
WITH held AS (
    SELECT
        a.value AS assignee,
        greatest(a.valid_from, s.valid_from) AS begins,
        least(a.valid_until, s.valid_until) AS ends
    FROM field_validity_intervals a JOIN field_validity_intervals s USING (ticket_id)
    WHERE a.field_name = 'assignee_id' AND a.value IS NOT NULL
        AND s.field_name = 'status' AND s.value IN ('new', 'open', 'pending', 'hold')
        AND begins < ends
), loads AS (
    SELECT assignee, moment, count(*) AS tickets
    FROM (SELECT DISTINCT assignee, begins AS moment FROM held) JOIN held USING (assignee)
    WHERE begins <= moment AND moment < ends
    GROUP BY ALL
)
SELECT
    assignee,
    max(tickets) AS peak_load,
    first(moment ORDER BY tickets DESC, moment) AS peak_at,
    (SELECT count(*) FROM held h WHERE h.assignee = l.assignee AND ends > TIMESTAMP '2024-02-15') AS current_load
FROM loads l
GROUP BY assignee
