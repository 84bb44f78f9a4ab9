-- The writes of a status. Copies stay: they last no time and change no status.
SELECT /*+ BROADCAST(busy) */
    ticket_id,
    if(busy_id IS NULL, NULL, unix_timestamp(updated) div 3600) AS hour,
    updated AS at,
    value AS status
FROM {source}.ticket_field_history LEFT JOIN {schema}.busy_tickets busy ON busy_id = ticket_id
WHERE field_name = 'status'
