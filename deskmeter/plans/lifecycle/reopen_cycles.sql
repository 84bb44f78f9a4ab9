-- uses: field_versions
WITH solves AS (SELECT * FROM field_versions WHERE field_name = 'status' AND value = 'solved')
SELECT
    o.ticket_id,
    row_number() OVER (PARTITION BY o.ticket_id ORDER BY o.version_number) AS reopen_number,
    s.updated AS solved_at,
    o.updated AS reopened_at,
    date_sub('second', s.updated, o.updated) AS held_seconds,
    again.updated AS solved_again_at,
    date_sub('second', o.updated, again.updated) AS rework_seconds
FROM field_versions o
JOIN solves s ON s.ticket_id = o.ticket_id AND s.version_number = o.version_number - 1
ASOF LEFT JOIN solves again ON again.ticket_id = o.ticket_id AND o.version_number < again.version_number
WHERE o.field_name = 'status' AND o.value = 'open'
