-- uses: ticket_metrics_multi, sla_response_time_targets
-- as of: 2024-03-01
WITH view_rows AS (
    SELECT 'reply_time' AS view_name, to_json(t) AS cells FROM reply_time_multi t
    UNION ALL SELECT 'first_resolution_time', to_json(t) FROM first_resolution_multi t
    UNION ALL SELECT 'full_resolution_time', to_json(t) FROM full_resolution_multi t
    UNION ALL SELECT 'wait_times', to_json(t) FROM wait_times_multi t
    UNION ALL SELECT 'ticket_metrics', to_json(t) FROM ticket_metrics_multi t
    UNION ALL SELECT 'sla_metric_by_ticket', to_json(t) FROM sla_metric_by_ticket t
    UNION ALL SELECT 'sla_response_time_targets', to_json(t) FROM sla_response_time_targets t
), view_cells AS (
    SELECT view_name, column_name, cells ->> column_name AS cell
    FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM view_rows)
)
SELECT
    view_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
    (sum(try_cast(cell AS BIGINT)) FILTER (NOT ends_with(column_name, '_id')))::BIGINT AS total,
    max(try_cast(cell AS TIMESTAMP)) AS latest
FROM view_cells
GROUP BY ALL
