-- The intersections of status stretches and assignments; business minutes are null if no opening is touched.
-- uses: field_versions, schedule_versions, standard_openings
WITH slices AS (
    SELECT
        ticket_id,
        greatest(updated, assigned) AS slice_start,
        least(f.replaced, s.replaced, TIMESTAMP '2024-02-15') AS slice_end,
        value AS status,
        schedule_id,
        (date_sub('second', TIMESTAMP '1970-01-04', slice_start) % 604800 + 30) // 60 AS start_minute,
        (date_sub('second', slice_start, slice_end) + 30) // 60 AS calendar_minutes
    FROM field_versions f JOIN schedule_versions s USING (ticket_id)
    WHERE field_name = 'status' AND slice_start < slice_end
)
SELECT *, (
    SELECT sum(least(closes, start_minute + calendar_minutes) - greatest(opens, start_minute))
    FROM standard_openings o
    WHERE o.schedule_id = slices.schedule_id AND opens <= start_minute + calendar_minutes AND closes >= start_minute
)::BIGINT AS business_minutes
FROM slices
