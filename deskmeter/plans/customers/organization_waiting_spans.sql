-- A span ends at each instant after which no wait is under way.
-- uses: field_versions
WITH waits AS (
    SELECT organization_id, ticket_id, updated AS begins, coalesce(replaced, TIMESTAMP '2024-02-15') AS ends
    FROM field_versions JOIN ticket t ON t.id = ticket_id JOIN helpdesk_user u ON u.id = requester_id
    WHERE organization_id IS NOT NULL AND field_name = 'status' AND value IN ('new', 'open', 'hold') AND begins < ends
), calm AS (
    SELECT DISTINCT organization_id, moment AS span_end
    FROM (SELECT organization_id, unnest([begins, ends]) AS moment, unnest([1, -1]) AS step FROM waits)
    QUALIFY sum(step) OVER (PARTITION BY organization_id ORDER BY moment) = 0
)
SELECT w.organization_id, min(begins) AS span_start, span_end, count(DISTINCT ticket_id) AS ticket_count
FROM waits w ASOF JOIN calm c ON c.organization_id = w.organization_id AND ends <= span_end
GROUP BY w.organization_id, span_end
