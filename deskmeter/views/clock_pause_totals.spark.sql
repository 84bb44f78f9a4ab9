-- The whole minutes that each ticket's metrics have stood still. The calendar bounds the lists of weeks.
WITH counted AS (
    SELECT *, (least(resume, {schema}.epoch_seconds({as_of})) - pause) div 60 AS paused FROM {schema}.clock_pauses
)
SELECT
    ticket_id, metric,
    sum(greatest(paused, 0)) AS total_paused,
    array_distinct(flatten(collect_set(edge_weeks))) AS edge_weeks,
    collect_set(covered_weeks) AS covered_weeks
FROM counted
GROUP BY ticket_id, metric
