-- Each schedule's weekly shifts in local minutes.
SELECT id AS schedule_id, collect_list(struct(start_time AS opens, end_time AS closes)) AS shifts
FROM {source}.business_schedule
GROUP BY id
