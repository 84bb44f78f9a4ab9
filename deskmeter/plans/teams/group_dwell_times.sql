-- uses: field_versions, group_stretches, wait_weights
WITH stays AS (
    SELECT *, greatest(updated, held_from) AS begins, least(replaced, held_to, TIMESTAMP '2024-02-15') AS ends
    FROM field_versions JOIN group_stretches USING (ticket_id) JOIN wait_weights ON status = value
    WHERE field_name = 'status' AND begins < ends
)
SELECT
    ticket_id, group_id,
    sum(requester_wait * date_sub('second', begins, ends))::BIGINT AS requester_wait_seconds,
    sum(agent_wait * date_sub('second', begins, ends))::BIGINT AS agent_wait_seconds,
    sum(on_hold * date_sub('second', begins, ends))::BIGINT AS on_hold_seconds
FROM stays
GROUP BY ticket_id, group_id
