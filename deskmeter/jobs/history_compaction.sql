SELECT
    field_name,
    date_trunc('month', updated)::DATE AS month_start,
    sum(sent)::BIGINT AS rows_read,
    count(*) AS rows_kept,
    count(*) FILTER (first_synced > updated + INTERVAL 24 HOUR) AS late_rows,
    count(DISTINCT ticket_id) AS ticket_count
FROM (
    SELECT * EXCLUDE (synced_at), min(synced_at) AS first_synced, count(*) AS sent
    FROM ticket_field_history
    GROUP BY ALL
)
GROUP BY ALL
