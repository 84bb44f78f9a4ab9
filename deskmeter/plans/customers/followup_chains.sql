WITH RECURSIVE cases AS (
    SELECT id, id AS root_id, created_at AS began_at, 0::BIGINT AS link_count
    FROM ticket
    WHERE followup_of IS NULL OR followup_of NOT IN (SELECT id FROM ticket)
    UNION ALL
    SELECT t.id, root_id, began_at, link_count + 1 FROM ticket t JOIN cases c ON c.id = t.followup_of
)
SELECT id AS ticket_id, root_id, link_count, case_size, date_sub('second', began_at, created_at) AS seconds_since_root
FROM ticket LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS case_size FROM cases) USING (id)
