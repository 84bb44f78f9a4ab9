-- The weeks since the epoch whose Monday 00:00 lies in a daylight saving period.
SELECT
    time_zone AS daylight_zone, daylight_offset,
    ceil(({schema}.epoch_seconds(daylight_start) - 86400) / 604800) AS daylight_first,
    floor(({schema}.epoch_seconds(daylight_end) - 86400) / 604800) AS daylight_last
FROM {source}.daylight_time
