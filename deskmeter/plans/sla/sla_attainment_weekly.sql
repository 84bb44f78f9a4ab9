-- uses: sla_outcomes
WITH weekly AS (
    SELECT
        sla_policy_id, metric,
        sla_start_time::DATE - dayofweek(sla_start_time)::INT AS week_start,
        count(*) FILTER (outcome = 'achieved') AS achieved_count,
        count(*) FILTER (outcome = 'breached') AS breached_count,
        count(*) FILTER (outcome = 'active') AS active_count
    FROM sla_outcomes
    GROUP BY ALL
)
SELECT *, achieved_count / nullif(achieved_count + breached_count, 0) AS attainment, (
    SELECT sum(r.achieved_count) / nullif(sum(r.achieved_count + r.breached_count), 0)
    FROM weekly r
    WHERE r.sla_policy_id = w.sla_policy_id AND r.metric = w.metric
        AND r.week_start BETWEEN w.week_start - 21 AND w.week_start
) AS attainment_4w
FROM weekly w
