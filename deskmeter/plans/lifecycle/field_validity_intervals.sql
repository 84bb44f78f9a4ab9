-- uses: field_versions
SELECT
    ticket_id, field_name, version_number, value,
    updated AS valid_from,
    coalesce(replaced, TIMESTAMP '2999-12-31 23:59:59') AS valid_until,
    replaced IS NULL AS is_current
FROM field_versions
