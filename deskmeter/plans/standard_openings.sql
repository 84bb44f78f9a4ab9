-- Every schedule's opening intervals on one axis of minutes, for more weeks than the data spans.
WITH times AS (
    SELECT created_at AS seen FROM ticket
    UNION ALL SELECT created_at FROM ticket_schedule
    UNION ALL SELECT updated FROM ticket_field_history
    UNION ALL SELECT created FROM ticket_comment
    UNION ALL SELECT TIMESTAMP '2024-02-15'
), repeated AS (
    SELECT *, unnest(range((SELECT date_sub('day', min(seen), max(seen)) // 7 + 3 FROM times))) AS week_number
    FROM business_schedule
    WHERE end_time_utc >= 0 AND start_time_utc <= 10080
)
SELECT
    id AS schedule_id,
    week_number,
    10080 * week_number + greatest(start_time_utc, 0) AS opens,
    10080 * week_number + least(end_time_utc, 10080) AS closes
FROM repeated
