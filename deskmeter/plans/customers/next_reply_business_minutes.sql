-- uses: next_reply_times, schedule_versions, standard_openings
WITH segments AS (
    SELECT
        ticket_id, turn_number, schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', greatest(asked_at, assigned)) % 604800 + 30) // 60 AS begins,
        (date_sub('second', greatest(asked_at, assigned), least(answered_at, replaced)) + 30) // 60 AS lasts
    FROM next_reply_times JOIN schedule_versions USING (ticket_id)
    WHERE answered_at IS NOT NULL AND greatest(asked_at, assigned) < least(answered_at, replaced)
), measured AS (
    SELECT *, (
        SELECT sum(least(closes, begins + lasts) - greatest(opens, begins))
        FROM standard_openings o
        WHERE o.schedule_id = segments.schedule_id AND opens <= begins + lasts AND closes >= begins
    ) AS business
    FROM segments
)
SELECT
    ticket_id, turn_number,
    count(lasts) AS segment_count,
    coalesce(sum(lasts), 0)::BIGINT AS calendar_minutes,
    coalesce(sum(business), 0)::BIGINT AS business_minutes
FROM next_reply_times LEFT JOIN measured USING (ticket_id, turn_number)
WHERE answered_at IS NOT NULL
GROUP BY ticket_id, turn_number
