WITH parsed AS (
    SELECT DISTINCT message_id, ticket_id, op, CASE WHEN json_valid(payload) THEN payload END AS body FROM ticket_feed
), judged AS (
    SELECT
        *,
        try_strptime(body ->> 'created_at', '%Y-%m-%dT%H:%M:%SZ') AS created,
        CASE
            WHEN ticket_id IS NULL THEN 'no_key'
            WHEN op IN ('upsert', 'delete') IS NOT TRUE THEN 'bad_op'
            WHEN op = 'delete' THEN NULL
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN (strftime(created, '%Y-%m-%dT%H:%M:%SZ') = (body ->> 'created_at')) IS NOT TRUE THEN 'bad_created_at'
            WHEN list_bool_or([
                json_type(id) <> 'NULL' AND (json_type(id) NOT LIKE '%BIGINT' OR try_cast(id AS BIGINT) IS NULL)
                FOR id IN [body -> 'requester_id', body -> 'assignee_id']
            ]) THEN 'bad_user'
        END AS reject_reason,
        CASE WHEN op = 'upsert' AND reject_reason IS NULL THEN body END AS accepted
    FROM parsed
)
SELECT
    message_id, ticket_id, op, reject_reason,
    CASE WHEN accepted IS NOT NULL THEN created END AS created_at,
    (accepted ->> 'requester_id')::BIGINT AS requester_id,
    (accepted ->> 'assignee_id')::BIGINT AS assignee_id,
    CASE WHEN json_type(accepted, 'subject') = 'VARCHAR' THEN accepted ->> 'subject' END AS subject
FROM judged
