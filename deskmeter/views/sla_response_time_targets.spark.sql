-- The breach time of every clock whose ledger runs out. Pause totals are matched by ticket alone, so a ticket with
-- pauses in two running metrics lists each of its clocks twice.
WITH spent AS (
    -- A run ends the ledger where it uses up what was left before it, or at its first opening if nothing was.
    SELECT *, time_left + run_minutes AS left_before, greatest(left_before, 1) - 1 AS last_used
    FROM {schema}.clock_ledger
    WHERE time_left <= 0
), openings AS (
    SELECT id, end_time, end_time - start_time AS length, sum(end_time - start_time) OVER in_order AS open_by_end
    FROM {source}.business_schedule
    WINDOW in_order AS (PARTITION BY id ORDER BY start_time)
), exhausted AS (
    SELECT
        ticket_id, metric, instance_id, sla_policy_id, schedule_id, business_hours, target, started,
        work_paused, wait_paused,
        60 * min(10080 * week + left_before + CASE
            WHEN run_minutes = 0 THEN end_minute
            ELSE last_used div weekly_minutes * (10080 - weekly_minutes) + end_time - open_by_end - ahead
        END) AS exhausted
    FROM spent
    LEFT JOIN openings ON id = schedule_id AND run_minutes > 0
        AND open_by_end - length <= last_used % weekly_minutes AND last_used % weekly_minutes < open_by_end
    GROUP BY ALL
)
SELECT
    ticket_id, metric, instance_id, sla_policy_id, schedule_id,
    {schema}.from_epoch_seconds(started) AS sla_start_time,
    {schema}.from_epoch_seconds(CASE
        WHEN business_hours THEN exhausted
        ELSE started + 60 * (target + if(metric = 'agent_work_time', coalesce(total_paused, 0), 0))
    END) AS breach_time,
    target
FROM (SELECT *, explode_outer(array_compact(array(work_paused, wait_paused))) AS total_paused FROM exhausted)
