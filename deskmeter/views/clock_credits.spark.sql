-- What pauses give back of each opening interval in the weeks around their ends. Equal credits are counted, so the
-- minutes of an interval bound its list however often the ticket changes status. `credits` maps openings to lists.
WITH weeks AS (
    SELECT ticket_id, metric, pause, resume, schedule_id, week, 60 * coalesce(daylight_offset, standard_offset) AS ahead
    FROM (SELECT *, explode_outer(edge_weeks) AS week FROM {schema}.clock_pauses)
    JOIN {schema}.clock_schedules USING (ticket_id)
    LEFT JOIN {schema}.daylight_weeks ON daylight_zone = time_zone AND week BETWEEN daylight_first AND daylight_last
    DISTRIBUTE BY ticket_id, metric, week
), intervals AS (
    SELECT
        ticket_id, metric, week,
        start_time - ahead AS opens,
        end_time - ahead AS closes,
        pause - 604800 * week AS since,
        resume - 604800 * week AS until
    FROM weeks JOIN {source}.business_schedule ON id = schedule_id
), shared AS (
    SELECT
        ticket_id, metric, week, opens,
        {schema}.strict_greatest(opens, since div 60) AS start_minute,
        {schema}.strict_least(closes, until div 60) AS end_minute
    FROM intervals
    WHERE since <= 60 * closes AND until >= 60 * opens
), listed AS (
    SELECT ticket_id, metric, week, opens, collect_list(struct(start_minute, end_minute, weight)) AS credits
    FROM (SELECT *, -count(*) AS weight FROM shared GROUP BY ALL)
    GROUP BY ticket_id, metric, week, opens
)
SELECT ticket_id, metric, week, map_from_entries(collect_list(struct(opens, credits))) AS credits
FROM listed
GROUP BY ticket_id, metric, week
