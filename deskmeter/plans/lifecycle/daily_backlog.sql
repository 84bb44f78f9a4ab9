-- uses: backlog_days, group_stretches
SELECT midnight::DATE AS backlog_date, group_id, status, count(*) AS ticket_count
FROM backlog_days JOIN group_stretches USING (ticket_id)
WHERE held_from <= midnight AND midnight < held_to
GROUP BY ALL
