-- Each write of a status, with the status before it and the time of the next write.
WITH writes AS (
    SELECT * FROM {schema}.status_writes DISTRIBUTE BY ticket_id, hour
), hours AS (
    SELECT
        ticket_id, hour,
        lag(max(struct(at, status))) OVER by_hour AS last_before,
        lead(min(at)) OVER by_hour AS first_after
    FROM writes
    WHERE hour IS NOT NULL
    GROUP BY ticket_id, hour
    WINDOW by_hour AS (PARTITION BY ticket_id ORDER BY hour)
)
SELECT /*+ SHUFFLE_HASH(hours) */
    ticket_id, at, status,
    coalesce(lag(struct(at, status)) OVER in_hour, last_before).status AS status_before,
    coalesce(lead(at) OVER in_hour, first_after) AS replaced_at
FROM writes LEFT JOIN hours USING (ticket_id, hour)
WINDOW in_hour AS (PARTITION BY ticket_id, hour ORDER BY at, status)
