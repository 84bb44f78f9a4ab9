-- uses: sla_outcomes, field_versions
SELECT
    coalesce(value, '(none)') AS group_id,
    row_number() OVER (PARTITION BY group_id ORDER BY breach_time, o.ticket_id, metric, instance_id) AS queue_position,
    o.ticket_id, metric, instance_id, breach_time,
    date_sub('minute', TIMESTAMP '2024-02-15', breach_time) AS minutes_left
FROM sla_outcomes o
LEFT JOIN field_versions f ON f.ticket_id = o.ticket_id AND field_name = 'group_id' AND replaced IS NULL
WHERE outcome = 'active'
QUALIFY queue_position <= 20
