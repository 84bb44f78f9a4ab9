-- Every schedule's true opening intervals as UTC instants, from 2022 to 2060.
WITH switches AS (
    SELECT time_zone, TIMESTAMP '1900-01-01' AS since, standard_offset AS hours_ahead FROM time_zone
    UNION ALL
    SELECT time_zone, unnest([daylight_start, daylight_end]), unnest([daylight_offset, standard_offset])
    FROM daylight_time JOIN time_zone USING (time_zone)
), eras AS (
    SELECT *, true AS with_daylight,
        lead(since, 1, TIMESTAMP '2999-01-01') OVER (PARTITION BY time_zone ORDER BY since) AS till
    FROM switches
    UNION ALL
    SELECT time_zone, TIMESTAMP '1900-01-01', standard_offset, false, TIMESTAMP '2999-01-01' FROM time_zone
), repeated AS (
    SELECT *, unnest(range(TIMESTAMP '2022-01-02', TIMESTAMP '2060-01-01', INTERVAL 7 DAY)) AS sunday
    FROM business_schedule
)
SELECT
    id AS schedule_id,
    with_daylight,
    greatest(sunday + to_minutes(start_time - 60 * hours_ahead), since) AS opens,
    least(sunday + to_minutes(end_time - 60 * hours_ahead), till) AS closes
FROM repeated JOIN eras USING (time_zone)
WHERE opens < closes
