-- Lists the stretches in which each clock runs and adds them up until the target is reached.
-- uses: sla_metric_by_ticket, sla_pause_sessions, first_schedules, local_openings
WITH stops AS (
    SELECT ticket_id, metric, pause_time, resume_time FROM sla_pause_sessions WHERE pause_time < resume_time
    UNION
    SELECT ticket_id, metric, TIMESTAMP '2999-01-01', NULL FROM sla_metric_by_ticket
), gaps AS (
    SELECT *, lag(resume_time) OVER (PARTITION BY ticket_id, metric ORDER BY pause_time) AS resumed FROM stops
), unpaused AS (
    SELECT c.*, greatest(resumed, sla_applied_at) AS runs_from, pause_time AS runs_to
    FROM sla_metric_by_ticket c JOIN gaps USING (ticket_id, metric)
    WHERE runs_from < runs_to
), weekly AS (
    SELECT id AS schedule_id, sum(end_time - start_time) AS open_minutes FROM business_schedule GROUP BY id
), searched AS (
    SELECT *, unnest(generate_series(
        date_trunc('week', runs_from) - INTERVAL 7 DAY,
        least(runs_to, runs_from + to_weeks((2 * target // open_minutes + 3)::INT)),
        INTERVAL 7 DAY
    )) AS searched_week
    FROM unpaused JOIN first_schedules USING (ticket_id) JOIN weekly USING (schedule_id)
    WHERE business_hours
), running AS (
    SELECT * FROM unpaused WHERE business_hours IS NOT TRUE
    UNION ALL BY NAME
    SELECT s.* REPLACE (greatest(runs_from, opens) AS runs_from, least(runs_to, closes) AS runs_to)
    FROM searched s JOIN local_openings o ON o.schedule_id = s.schedule_id AND date_trunc('week', opens) = searched_week
    WHERE with_daylight AND opens < s.runs_to AND closes > s.runs_from
), counted AS (
    SELECT *, sum(date_sub('second', runs_from, runs_to)) OVER in_order - 60 * target AS surplus
    FROM running
    WINDOW in_order AS (PARTITION BY ticket_id, metric, instance_id ORDER BY runs_from)
)
SELECT
    ticket_id, metric, instance_id, c.sla_applied_at, c.target,
    min(runs_to - to_seconds(surplus::BIGINT)) FILTER (surplus >= 0) AS due_at
FROM sla_metric_by_ticket c LEFT JOIN counted USING (ticket_id, metric, instance_id)
GROUP BY ALL
