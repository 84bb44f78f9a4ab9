-- Each schedule's weekly shifts in UTC minutes at the standard offset, without what spills over the week.
SELECT
    id AS schedule_id,
    collect_list(struct(greatest(start_time_utc, 0) AS opens, least(end_time_utc, 10080) AS closes)) AS shifts
FROM {source}.business_schedule
WHERE end_time_utc >= 0 AND start_time_utc <= 10080
GROUP BY id
