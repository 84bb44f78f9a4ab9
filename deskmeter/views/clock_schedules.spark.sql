-- The schedule on which a ticket's clocks run: its first, if that and its zone are known.
WITH firsts AS (
    SELECT ticket_id, min(struct(created_at, schedule_id)).schedule_id AS schedule_id
    FROM {source}.ticket_schedule
    GROUP BY ticket_id
), profiles AS (
    SELECT id AS schedule_id, time_zone, standard_offset, sum(end_time_utc - start_time_utc) AS weekly_minutes
    FROM {source}.business_schedule JOIN {source}.time_zone USING (time_zone)
    GROUP BY id, time_zone, standard_offset
)
SELECT * FROM firsts JOIN profiles USING (schedule_id)
