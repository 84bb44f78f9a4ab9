-- uses: durations_single, durations_multi
SELECT
    ticket_id,
    CASE event_name
        WHEN 'first_reply' THEN 'reply'
        WHEN 'first_solve' THEN 'first_resolution'
        ELSE 'full_resolution'
    END AS metric,
    s.business AS single_minutes,
    m.business AS multi_minutes,
    s.business - m.business AS drift_minutes,
    (SELECT count(DISTINCT schedule_id) FROM ticket_schedule a WHERE a.ticket_id = s.ticket_id) AS schedule_count
FROM durations_single s LEFT JOIN durations_multi m USING (ticket_id, event_name)
WHERE s.business IS DISTINCT FROM m.business
