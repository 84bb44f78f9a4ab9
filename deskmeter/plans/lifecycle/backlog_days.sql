-- Every midnight at which a ticket was unsolved, with its status then.
-- uses: field_validity_intervals
SELECT ticket_id, value AS status, midnight
FROM (
    SELECT *, unnest(generate_series(valid_from::DATE, least(valid_until, TIMESTAMP '2024-02-15'), INTERVAL 1 DAY))
        AS midnight
    FROM field_validity_intervals
    WHERE field_name = 'status' AND value IN ('new', 'open', 'pending', 'hold')
)
WHERE valid_from <= midnight AND midnight < valid_until
