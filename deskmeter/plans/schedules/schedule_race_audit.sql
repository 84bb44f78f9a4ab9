-- uses: field_versions, schedule_versions
SELECT
    s.ticket_id,
    updated AS solved_at,
    earlier.schedule_id AS schedule_before,
    later.schedule_id AS schedule_after,
    later.assigned AS changed_at
FROM field_versions s
JOIN schedule_versions earlier ON earlier.ticket_id = s.ticket_id
    AND earlier.assigned < updated AND coalesce(earlier.replaced, 'infinity') >= updated
JOIN schedule_versions later ON later.ticket_id = s.ticket_id
    AND later.assigned <= updated + INTERVAL 5 SECOND
    AND coalesce(later.replaced, 'infinity') > updated + INTERVAL 5 SECOND
WHERE field_name = 'status' AND value = 'solved' AND schedule_before <> schedule_after
