-- uses: field_versions, wait_weights
SELECT
    ticket_id,
    max(value) FILTER (replaced IS NULL) AS current_status,
    max(updated) AS status_updated_at,
    coalesce(sum(agent_wait * date_sub('second', updated, replaced)), 0)::BIGINT AS agent_wait_seconds,
    coalesce(sum(requester_wait * date_sub('second', updated, replaced)), 0)::BIGINT AS requester_wait_seconds,
    coalesce(sum(on_hold * date_sub('second', updated, replaced)), 0)::BIGINT AS on_hold_seconds
FROM field_versions LEFT JOIN wait_weights ON status = value
WHERE field_name = 'status'
GROUP BY ticket_id
