-- The debits and credits of each clock's horizon, with the minutes of its target that are left after each. Weeks unfold
-- into intervals only after the last shuffle.
WITH weeks AS (
    SELECT *
    FROM {schema}.clock_horizons LEFT JOIN {schema}.clock_credits USING (ticket_id, metric, week)
    DISTRIBUTE BY ticket_id, metric, instance_id
), intervals AS (
    SELECT weeks.*, start_time - ahead AS opens, end_time - ahead AS closes
    FROM weeks LEFT JOIN {source}.business_schedule ON id = schedule_id AND run_minutes = 0
), entries AS (
    SELECT
        *,
        greatest(opens, (started - 604800 * week) div 60) AS clock_minute,
        inline(concat(
            array(struct(opens AS start_minute, closes AS end_minute, 1L AS weight)),
            if(
                is_covered,
                array(struct(opens AS start_minute, closes AS end_minute, -1L AS weight)),
                coalesce(try_element_at(credits, opens), array())
            )
        ))
    FROM intervals
)
SELECT
    ticket_id, metric, instance_id, sla_policy_id, schedule_id, business_hours, target, started, weekly_minutes,
    work_paused, wait_paused, week, ahead, run_minutes, end_minute,
    target + minutes_before_start - sum(weight * CASE
        WHEN run_minutes > 0 THEN run_minutes
        WHEN end_minute + 10080 * week_number > clock_minute THEN end_minute - greatest(start_minute, clock_minute)
        ELSE 0
    END) OVER (PARTITION BY ticket_id, metric, instance_id ORDER BY week, start_minute, weight > 0) AS time_left
FROM entries
