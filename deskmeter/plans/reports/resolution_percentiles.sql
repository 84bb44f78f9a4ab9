-- uses: full_resolution_multi
WITH measured AS (
    SELECT strftime(created_at, '%Y-%m') AS label, coalesce(channel, '(none)') AS came_by,
        full_resolution_time_in_business_minutes AS lasts
    FROM ticket JOIN full_resolution_multi ON ticket_id = id
    WHERE lasts IS NOT NULL
)
SELECT
    ['month_channel', 'month', 'channel', 'total'][grouping(label, came_by) + 1] AS grain,
    coalesce(label, '(all)') AS created_month,
    coalesce(came_by, '(all)') AS channel,
    count(*) AS ticket_count,
    avg(lasts) AS mean_minutes,
    list_sort(list(lasts))[(count(*) * 50 + 99) // 100] AS p50,
    list_sort(list(lasts))[(count(*) * 90 + 99) // 100] AS p90,
    list_sort(list(lasts))[(count(*) * 99 + 99) // 100] AS p99
FROM measured
GROUP BY CUBE (label, came_by)
HAVING count(*) > 0
