-- Measures each clock's whole span and takes off the parts of it that are paused.
-- uses: fulfilled_clocks, sla_pause_sessions, first_schedules, local_openings
WITH clocks AS (
    SELECT *, coalesce(fulfilled_at, TIMESTAMP '2024-02-15') AS ended
    FROM fulfilled_clocks LEFT JOIN first_schedules USING (ticket_id)
), spans AS (
    SELECT *, sla_applied_at AS since, ended AS till, 1 AS sign FROM clocks
    UNION ALL
    SELECT c.*, greatest(sla_applied_at, pause_time), least(ended, resume_time), -1
    FROM clocks c JOIN sla_pause_sessions USING (ticket_id, metric)
    WHERE pause_time < ended AND resume_time > sla_applied_at
), parts AS (
    SELECT ticket_id, metric, instance_id, sign * date_sub('second', since, till) AS seconds
    FROM spans WHERE business_hours IS NOT TRUE
    UNION ALL
    SELECT ticket_id, metric, instance_id, sign * date_sub('second', greatest(since, opens), least(till, closes))
    FROM spans JOIN local_openings USING (schedule_id)
    WHERE business_hours AND with_daylight AND opens < till AND closes > since AND opens < TIMESTAMP '2025-01-01'
), judged AS (
    SELECT
        sla_policy_id, metric, priority, target, coalesce(seconds, 0) AS used,
        (fulfilled_at IS NOT NULL OR used > 60 * target)
            AND (business_hours IS NOT TRUE OR schedule_id IN (SELECT schedule_id FROM local_openings)) AS is_judged
    FROM clocks
    LEFT JOIN (SELECT ticket_id, metric, instance_id, sum(seconds)::BIGINT AS seconds FROM parts GROUP BY ALL)
        USING (ticket_id, metric, instance_id)
), counted AS (
    SELECT
        sla_policy_id, metric, priority, target, count(*) AS clock_count, count(*) FILTER (is_judged) AS judged_count,
        count(*) FILTER (is_judged AND used <= 60 * target) AS met_count,
        list(greatest((used + 59) // 60, 1) ORDER BY used) FILTER (is_judged) AS minutes
    FROM judged
    GROUP BY ALL
)
SELECT
    * EXCLUDE (minutes),
    minutes[(80 * judged_count + 99) // 100] AS target_80,
    minutes[(95 * judged_count + 99) // 100] AS target_95
FROM counted
