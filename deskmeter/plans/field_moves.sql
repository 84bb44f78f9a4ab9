-- The writes that change a field, leaving out nulls and stray statuses, with the neighbouring moves.
-- uses: field_versions
SELECT
    ticket_id, field_name, updated, value,
    row_number() OVER in_order AS step,
    lag(value) OVER in_order AS came_from,
    lag(updated) OVER in_order AS came_at,
    lead(value) OVER in_order AS goes_to
FROM (
    SELECT * FROM field_versions
    WHERE value IS NOT NULL
        AND (field_name <> 'status' OR value IN ('new', 'open', 'pending', 'hold', 'solved', 'closed'))
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY ticket_id, field_name ORDER BY version_number)
)
WINDOW in_order AS (PARTITION BY ticket_id, field_name ORDER BY version_number)
