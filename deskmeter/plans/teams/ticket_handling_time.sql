-- Cuts each user's time at every start and end, and shares each stretch among the tickets that run in it.
WITH timers AS (
    SELECT DISTINCT id, ticket_id, user_id, seconds, started_at, started_at + to_seconds(seconds) AS ended_at
    FROM time_entry
    WHERE user_id IS NOT NULL AND seconds > 0
), stretches AS (
    SELECT *, lead(since) OVER (PARTITION BY user_id ORDER BY since) AS till
    FROM (SELECT DISTINCT user_id, unnest([started_at, ended_at]) AS since FROM timers)
), worked AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, since) AS tickets
    FROM (
        SELECT DISTINCT user_id, ticket_id, since, till
        FROM stretches JOIN timers USING (user_id)
        WHERE started_at <= since AND till <= ended_at
    )
), solves AS (
    SELECT ticket_id, min(updated) AS solved_at
    FROM ticket_field_history WHERE field_name = 'status' AND value = 'solved' GROUP BY ALL
), shares AS (
    SELECT
        ticket_id,
        sum(date_sub('second', since, till) / tickets) AS handling_seconds,
        coalesce(sum(date_sub('second', greatest(since, solved_at), till) / tickets) FILTER (solved_at < till), 0)
            AS after_solve_seconds
    FROM worked LEFT JOIN solves USING (ticket_id)
    GROUP BY ALL
)
SELECT
    ticket_id, count(*) AS entry_count, count(DISTINCT user_id) AS user_count, sum(seconds)::BIGINT AS logged_seconds,
    handling_seconds, after_solve_seconds
FROM timers JOIN shares USING (ticket_id)
GROUP BY ALL
