-- The time worked is that between neighbouring ends of a clock's overlaps while at least one is under way.
-- uses: sla_outcomes
WITH clocks AS (
    SELECT *, coalesce(fulfilled_at, TIMESTAMP '2024-02-15') AS ended FROM sla_outcomes
), shared AS (
    SELECT
        ticket_id, metric, instance_id, user_id, breach_time,
        greatest(sla_start_time, started_at) AS since,
        least(ended, started_at + to_seconds(t.seconds)) AS until
    FROM clocks JOIN (SELECT DISTINCT * FROM time_entry) t USING (ticket_id)
    WHERE t.seconds > 0 AND since < until
), logged AS (
    SELECT
        ticket_id, metric, instance_id,
        count(*) AS entry_count,
        count(DISTINCT user_id) AS user_count,
        sum(date_sub('second', since, until)) AS logged_seconds,
        sum(greatest(date_sub('second', greatest(since, breach_time), until), 0)) AS overdue_seconds,
        min(since) AS first_work_at
    FROM shared
    GROUP BY ALL
), swept AS (
    SELECT
        ticket_id, metric, instance_id,
        sum(step) OVER in_order AS running,
        date_sub('second', moment, lead(moment) OVER in_order) AS lasts
    FROM (SELECT *, unnest([since, until]) AS moment, unnest([1, -1]) AS step FROM shared)
    WINDOW in_order AS (PARTITION BY ticket_id, metric, instance_id ORDER BY moment)
), worked AS (
    SELECT ticket_id, metric, instance_id, sum(lasts) AS worked FROM swept WHERE running > 0 GROUP BY ALL
)
SELECT
    ticket_id, metric, instance_id, outcome,
    coalesce(entry_count, 0) AS entry_count,
    coalesce(user_count, 0) AS user_count,
    coalesce(logged_seconds, 0)::BIGINT AS logged_seconds,
    coalesce(overdue_seconds, 0)::BIGINT AS overdue_seconds,
    coalesce(worked, 0)::BIGINT AS worked_seconds,
    date_sub('second', sla_start_time, ended) - worked_seconds AS idle_seconds,
    first_work_at
FROM clocks
LEFT JOIN logged USING (ticket_id, metric, instance_id)
LEFT JOIN worked USING (ticket_id, metric, instance_id)
