-- uses: ticket_events, schedule_versions, local_openings
WITH solved AS (
    SELECT ticket_id, created_at, event_at AS solved_at
    FROM ticket JOIN ticket_events ON ticket_id = id AND event_name = 'last_solve'
), open_parts AS (
    SELECT
        ticket_id, with_daylight,
        date_sub('second', greatest(created_at, assigned, opens), least(solved_at, replaced, closes)) AS lasts
    FROM solved JOIN schedule_versions USING (ticket_id) JOIN local_openings USING (schedule_id)
    WHERE opens < (SELECT max(solved_at) FROM solved) AND opens < solved_at AND closes > created_at AND lasts > 0
)
SELECT
    ticket_id, solved_at,
    coalesce(sum(lasts) FILTER (with_daylight), 0)::BIGINT AS local_seconds,
    coalesce(sum(lasts) FILTER (NOT with_daylight), 0)::BIGINT AS standard_seconds
FROM solved LEFT JOIN open_parts USING (ticket_id)
GROUP BY ticket_id, solved_at
