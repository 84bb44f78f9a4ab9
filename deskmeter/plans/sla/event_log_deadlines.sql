-- A countdown is due in the first stretch between pauses by whose end enough time has run.
WITH log AS (
    SELECT *, row_number() OVER in_order AS turn, lead(ts, 1, TIMESTAMP '9999-01-01') OVER in_order AS next_ts
    FROM (SELECT *, ts::DATE - dayofweek(ts)::INT AS week_start FROM events)
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id, week_start ORDER BY ts, event_type NULLS FIRST)
), pauses AS (
    SELECT user_id, week_start, min(ts) AS paused, max(next_ts) AS resumed
    FROM (
        SELECT *, turn - row_number() OVER (PARTITION BY user_id, week_start ORDER BY turn) AS run
        FROM log
        WHERE event_type = 'error'
    )
    GROUP BY user_id, week_start, run
), clocks AS (
    SELECT
        s.user_id, s.week_start,
        s.ts AS started_at,
        max(p.ts) AS basis_at,
        coalesce(floor(last(p.value ORDER BY p.ts, p.value) + 0.5), 24)::BIGINT AS target_hours
    FROM log s
    LEFT JOIN log p ON p.user_id = s.user_id AND p.week_start = s.week_start AND p.ts < s.ts
        AND p.event_type = 'purchase' AND p.value BETWEEN 1 AND 1000
    WHERE s.event_type = 'signup'
    GROUP BY s.user_id, s.week_start, s.ts
), halts AS (
    SELECT
        user_id, started_at, resumed,
        epoch_us(resumed) - epoch_us(greatest(paused, started_at)) AS lasts,
        epoch_us(resumed) - epoch_us(started_at) - sum(lasts) OVER (PARTITION BY user_id, started_at ORDER BY paused)
            < target_hours * 3600000000 AS is_reached
    FROM clocks JOIN pauses USING (user_id, week_start)
    WHERE resumed > greatest(paused, started_at)
), delays AS (
    SELECT
        user_id, started_at,
        count(*) AS pause_count,
        sum(lasts)::BIGINT AS delay,
        max(year(resumed)) = 9999 AS is_stuck
    FROM halts
    WHERE is_reached
    GROUP BY user_id, started_at
)
SELECT
    user_id, week_start, started_at, basis_at, target_hours,
    CASE WHEN is_stuck IS NOT TRUE THEN started_at + to_hours(target_hours) + to_microseconds(coalesce(delay, 0)) END
        AS due_at,
    coalesce(pause_count, 0) AS pause_count
FROM clocks LEFT JOIN delays USING (user_id, started_at)
