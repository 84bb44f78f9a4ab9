-- For every ticket with history, the group that held it at each time since the beginning of time.
-- uses: field_versions
SELECT ticket_id, coalesce(value, '(none)') AS group_id, updated AS held_from, coalesce(replaced, 'infinity') AS held_to
FROM field_versions
WHERE field_name = 'group_id'
UNION ALL
SELECT ticket_id, '(none)', TIMESTAMP '-infinity', coalesce(min(updated) FILTER (field_name = 'group_id'), 'infinity')
FROM field_versions
GROUP BY ticket_id
