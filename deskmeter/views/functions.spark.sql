epoch_seconds(moment TIMESTAMP_NTZ) RETURNS BIGINT
COMMENT 'Seconds since Sunday, 4 January 1970'
RETURN unix_timestamp(moment) - 3 * 86400;

from_epoch_seconds(elapsed BIGINT) RETURNS TIMESTAMP_NTZ
COMMENT 'The inverse of epoch_seconds'
RETURN TIMESTAMP_NTZ '1970-01-04 00:00:00' + INTERVAL '1' SECOND * elapsed;

reading_time(pinned STRING) RETURNS TIMESTAMP_NTZ
COMMENT 'The pinned UTC time, or the present second if the text is empty'
RETURN coalesce(
    CAST(nullif(pinned, '') AS TIMESTAMP_NTZ),
    TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL '1' SECOND * unix_seconds(current_timestamp())
);

sunday_week_start(moment TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
COMMENT 'Sunday 00:00 of the week that holds the moment'
RETURN CAST(date_sub(date(moment), dayofweek(moment) - 1) AS TIMESTAMP_NTZ);

rounded_minutes(since TIMESTAMP_NTZ, until TIMESTAMP_NTZ) RETURNS BIGINT
COMMENT 'Elapsed minutes, rounded half up and at least 0, and null if either end is null'
RETURN if(until < since, 0, (unix_timestamp(until) - unix_timestamp(since) + 30) div 60);

minutes_from_week_start(moment TIMESTAMP_NTZ) RETURNS BIGINT
COMMENT 'Minutes since Sunday 00:00, rounded half up, so the last seconds of Saturday give 10080'
RETURN {schema}.rounded_minutes({schema}.sunday_week_start(moment), moment);

strict_greatest(a BIGINT, b BIGINT) RETURNS BIGINT
COMMENT 'The greater whole number, and null if either is null'
RETURN CASE WHEN a >= b THEN a WHEN a < b THEN b END;

strict_least(a BIGINT, b BIGINT) RETURNS BIGINT
COMMENT 'The lesser whole number, and null if either is null'
RETURN CASE WHEN a <= b THEN a WHEN a > b THEN b END;

strict_latest(a TIMESTAMP_NTZ, b TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
COMMENT 'The later moment, and null if either is null'
RETURN CASE WHEN a >= b THEN a WHEN a < b THEN b END;

strict_earliest(a TIMESTAMP_NTZ, b TIMESTAMP_NTZ) RETURNS TIMESTAMP_NTZ
COMMENT 'The earlier moment, and null if either is null'
RETURN CASE WHEN a <= b THEN a WHEN a > b THEN b END;

business_minutes(shifts ARRAY<STRUCT<opens: BIGINT, closes: BIGINT>>, begins BIGINT, lasts BIGINT) RETURNS BIGINT
COMMENT 'The minutes that a span from a minute of the week shares with weekly shifts, and null if it touches none'
RETURN CASE WHEN exists(shifts, s -> s.opens + if(s.closes >= begins, 0, 10080) <= begins + lasts) THEN aggregate(
    shifts,
    0L,
    (total, s) -> total
        + (begins + lasts) div 10080 * (s.closes - s.opens)
        + least(greatest((begins + lasts) % 10080, s.opens), s.closes)
        - least(greatest(begins, s.opens), s.closes)
) END;
