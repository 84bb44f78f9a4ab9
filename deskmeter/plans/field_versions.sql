-- The distinct writes of each field in order, each with the time of the next.
SELECT *, row_number() OVER in_order AS version_number, lead(updated) OVER in_order AS replaced
FROM (SELECT DISTINCT ticket_id, field_name, updated, value FROM ticket_field_history)
WINDOW in_order AS (PARTITION BY ticket_id, field_name ORDER BY updated, value NULLS FIRST)
