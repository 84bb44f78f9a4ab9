-- uses: schedule_versions
SELECT
    ticket_id,
    row_number() OVER (PARTITION BY ticket_id ORDER BY assigned, schedule_id) AS version_number,
    schedule_id,
    assigned AS valid_from,
    coalesce(replaced, TIMESTAMP '2999-12-31 23:59:59') AS valid_until,
    replaced IS NULL AS is_current
FROM schedule_versions
