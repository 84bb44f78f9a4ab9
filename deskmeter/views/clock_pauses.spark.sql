-- The pauses of both pausing metrics in epoch seconds, with the weeks around their ends and those that they cover.
WITH unsolved AS (
    SELECT ticket_id, max(updated) AS last_unsolved_at
    FROM {source}.ticket_field_history
    WHERE field_name = 'status' AND value NOT IN ('solved', 'closed')
    GROUP BY ticket_id
), flagged AS (
    SELECT /*+ SHUFFLE_HASH(unsolved) */
        ticket_id, hour, at, status,
        (status IN ('pending', 'hold') OR status = 'solved' AND at < last_unsolved_at) IS TRUE AS work_paused,
        status <=> 'pending' AS wait_paused
    FROM {schema}.status_writes JOIN unsolved USING (ticket_id)
    DISTRIBUTE BY ticket_id, hour
), hours AS (
    SELECT
        ticket_id, hour,
        lag(max(struct(at, status, work_paused, wait_paused))) OVER by_hour AS last_before,
        lead(min(if(work_paused, NULL, at))) IGNORE NULLS OVER by_hour AS work_after,
        lead(min(if(wait_paused, NULL, at))) IGNORE NULLS OVER by_hour AS wait_after
    FROM flagged
    WHERE hour IS NOT NULL
    GROUP BY ticket_id, hour
    WINDOW by_hour AS (PARTITION BY ticket_id ORDER BY hour)
), scanned AS (
    SELECT /*+ SHUFFLE_HASH(hours) */
        ticket_id, at,
        work_paused AND NOT coalesce(lag(work_paused) OVER in_hour, last_before.work_paused, false) AS work_stops,
        wait_paused AND NOT coalesce(lag(wait_paused) OVER in_hour, last_before.wait_paused, false) AS wait_stops,
        coalesce(lead(if(work_paused, NULL, at)) IGNORE NULLS OVER in_hour, work_after, {end_of_time}) AS work_resumes,
        coalesce(lead(if(wait_paused, NULL, at)) IGNORE NULLS OVER in_hour, wait_after, {end_of_time}) AS wait_resumes
    FROM flagged LEFT JOIN hours USING (ticket_id, hour)
    WINDOW in_hour AS (PARTITION BY ticket_id, hour ORDER BY at, status)
), by_metric AS (
    SELECT
        ticket_id, at,
        stack(2, 'agent_work_time', work_stops, work_resumes, 'requester_wait_time', wait_stops, wait_resumes)
            AS (metric, stops, resumes)
    FROM scanned
), sessions AS (
    SELECT DISTINCT ticket_id, metric, {schema}.epoch_seconds(at) AS pause, {schema}.epoch_seconds(resumes) AS resume
    FROM by_metric
    WHERE stops
), dated AS (
    -- A zone's offset moves a week's intervals by less than a day.
    SELECT
        *,
        floor((pause - 86400) / 604800) AS beginning,
        least(floor((pause + 86400) / 604800) + 1, floor((resume + 86400) / 604800)) AS begun,
        floor((resume - 86400) / 604800) AS ending,
        floor((resume + 86400) / 604800) AS ended
    FROM sessions
    -- Spark would infer this for only some readers of the view, which could then not share the sessions.
    WHERE pause IS NOT NULL AND resume IS NOT NULL
)
SELECT
    ticket_id, metric, pause, resume,
    array_union(sequence(beginning, begun), sequence(ending, ended)) AS edge_weeks,
    CASE WHEN begun + 1 < ending THEN struct(begun + 1 AS first, ending - 1 AS last) END AS covered_weeks
FROM dated
