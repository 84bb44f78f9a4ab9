-- uses: sla_pause_sessions
SELECT
    ticket_id, metric,
    count(*) AS session_count,
    sum(date_sub('minute', pause_time, least(resume_time, TIMESTAMP '2024-02-15')))::BIGINT AS total_paused,
    max(year(resume_time)) = 2999 AS is_paused
FROM sla_pause_sessions
GROUP BY ticket_id, metric
