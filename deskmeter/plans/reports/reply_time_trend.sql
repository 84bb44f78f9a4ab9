-- uses: reply_time_multi
WITH measured AS (
    SELECT created_at::DATE AS created, reply_time_in_business_minutes AS lasts
    FROM ticket JOIN reply_time_multi ON ticket_id = id
), calendar AS (
    SELECT unnest(generate_series(min(created), max(created), INTERVAL 1 DAY))::DATE AS created_date FROM measured
)
SELECT
    created_date,
    count(*) FILTER (created = created_date) AS ticket_count,
    count(lasts) FILTER (created = created_date) AS measured_count,
    avg(lasts) FILTER (created = created_date) AS mean_minutes,
    avg(lasts) FILTER (created >= created_date - 6) AS mean_7d,
    avg(lasts) AS mean_28d
FROM calendar LEFT JOIN measured ON created BETWEEN created_date - 27 AND created_date
GROUP BY created_date
