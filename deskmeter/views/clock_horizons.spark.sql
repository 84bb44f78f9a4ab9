-- Each clock's horizon in parts. Its first two weeks and those around the end of a pause are parts of their own. Other
-- weeks of one UTC offset form a run of `run_minutes`, or are left out if a pause covers them.
-- Most clocks are steady: they have no pauses, see no daylight switch, and start before their schedule's next local
-- week. Their whole horizon is one run, of which the `minutes_before_start` do not count.
WITH clocks AS (
    SELECT
        *,
        max(if(metric = 'agent_work_time', total_paused, NULL)) OVER ticket AS work_paused,
        max(if(metric = 'requester_wait_time', total_paused, NULL)) OVER ticket AS wait_paused
    FROM (SELECT *, {schema}.epoch_seconds(sla_applied_at) AS started FROM {schema}.sla_metric_by_ticket)
    LEFT JOIN {schema}.clock_pause_totals USING (ticket_id, metric)
    JOIN {schema}.clock_schedules USING (ticket_id)
    WINDOW ticket AS (PARTITION BY ticket_id)
), dated AS (
    SELECT
        *,
        floor(started / 604800) AS first_week,
        first_week + bigint(round((target + coalesce(total_paused, 0)) / weekly_minutes)) + 2 AS beyond
    FROM clocks
), placed AS (
    SELECT
        dated.*,
        pmod(started, 604800) div 60 + 60 * coalesce(daylight_offset, standard_offset) AS local_start
    FROM dated
    LEFT JOIN {schema}.daylight_weeks
        ON daylight_zone = time_zone AND first_week BETWEEN daylight_first AND daylight_last
), switches AS (
    SELECT daylight_zone AS time_zone, flatten(collect_list(array(daylight_first, daylight_last + 1))) AS switch_weeks
    FROM {schema}.daylight_weeks
    GROUP BY daylight_zone
), judged AS (
    SELECT
        *,
        total_paused IS NULL AND target > 0 AND local_start < 10080
            AND exists(switch_weeks, w -> first_week < w AND w < beyond) IS NOT TRUE AS is_steady,
        concat(array(first_week, first_week + 1), coalesce(edge_weeks, array())) AS unfolded
    FROM placed LEFT JOIN switches USING (time_zone)
), cut AS (
    SELECT *, if(is_steady, array(first_week, beyond), sort_array(array_distinct(filter(
        concat(unfolded, transform(unfolded, w -> w + 1), coalesce(switch_weeks, array()), array(beyond)),
        w -> first_week <= w AND w <= beyond
    )))) AS cuts
    FROM judged
)
SELECT
    ticket_id, metric, instance_id, sla_policy_id, schedule_id, business_hours, target, started, weekly_minutes, week,
    work_paused, wait_paused,
    week - first_week AS week_number,
    60 * coalesce(daylight_offset, standard_offset) AS ahead,
    if(NOT is_steady AND array_contains(unfolded, week), 0, (cuts[place + 1] - week) * weekly_minutes) AS run_minutes,
    if(is_steady, aggregate(shifts, 0L, (total, s) -> total + greatest(least(local_start, s.closes) - s.opens, 0)), 0)
        AS minutes_before_start,
    is_covered
FROM (
    SELECT *, exists(covered_weeks, run -> run.first <= week AND week <= run.last) IS TRUE AS is_covered
    FROM (SELECT *, posexplode_outer(cuts) AS (place, week) FROM cut)
)
LEFT JOIN {schema}.local_hours USING (schedule_id)
LEFT JOIN {schema}.daylight_weeks ON daylight_zone = time_zone AND week BETWEEN daylight_first AND daylight_last
WHERE week < beyond AND (NOT is_covered OR array_contains(unfolded, week))
