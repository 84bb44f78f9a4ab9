-- Every ticket's counts and event times, beside its reply, resolution and wait times.
WITH writers AS (
    SELECT
        ticket_id, user_id,
        max(updated) AS wrote_at,
        max(updated) FILTER (WHERE field_name = 'status') AS status_updated_at,
        min(updated) FILTER (WHERE field_name = 'assignee_id') AS initially_assigned_at,
        max(updated) FILTER (WHERE field_name = 'assignee_id') AS assigned_at,
        max(updated) FILTER (WHERE value = 'solved') AS solved_at
    FROM {source}.ticket_field_history
    GROUP BY ticket_id, user_id
), milestones AS (
    SELECT
        id AS ticket_id,
        max(wrote_at) FILTER (WHERE user_id = assignee_id) AS assignee_updated_at,
        max(wrote_at) FILTER (WHERE user_id = requester_id) AS requester_updated_at,
        max(status_updated_at) AS status_updated_at,
        min(initially_assigned_at) AS initially_assigned_at,
        max(assigned_at) AS assigned_at,
        max(solved_at) AS solved_at
    FROM {source}.ticket LEFT JOIN writers ON ticket_id = id
    GROUP BY id
), stations AS (
    SELECT
        ticket_id,
        sum(int(value IS NOT NULL)) FILTER (WHERE field_name = 'group_id') AS group_stations,
        sum(int(value IS NOT NULL)) FILTER (WHERE field_name = 'assignee_id') AS assignee_stations
    FROM (
        SELECT DISTINCT ticket_id, field_name, value
        FROM {source}.ticket_field_history
        WHERE field_name IN ('group_id', 'assignee_id')
    )
    GROUP BY ticket_id
), reopened AS (
    SELECT ticket_id, count(*) AS reopens
    FROM {schema}.status_stretches
    WHERE status_before = 'solved' AND status = 'open'
    GROUP BY ticket_id
), commented AS (
    SELECT ticket_id, max(created) AS latest_comment_added_at FROM {source}.ticket_comment GROUP BY ticket_id
)
SELECT
    ticket_id, group_stations, assignee_stations, coalesce(reopens, 0) AS reopens, replies,
    assignee_updated_at, requester_updated_at, status_updated_at, initially_assigned_at, assigned_at, solved_at,
    latest_comment_added_at, {minute_columns}
FROM milestones
LEFT JOIN stations USING (ticket_id)
LEFT JOIN reopened USING (ticket_id)
LEFT JOIN commented USING (ticket_id)
LEFT JOIN {schema}.ticket_replies USING (ticket_id)
LEFT JOIN {schema}.reply_time USING (ticket_id)
LEFT JOIN {schema}.first_resolution_time USING (ticket_id)
LEFT JOIN {schema}.full_resolution_time USING (ticket_id)
LEFT JOIN {schema}.wait_times USING (ticket_id)
