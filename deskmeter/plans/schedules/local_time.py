"""Ticket metrics based on each schedule's DST-aware local business hours."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    when,
)

from deskmeter.functions.times import DAY, HOUR, WEEK, to_seconds
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.joins import salted_join
from deskmeter.operators.zoned_hours import ZonedHours
from deskmeter.plans.calendars import get_local_hours
from deskmeter.plans.events import (
    get_first_schedules,
    build_schedule_versions,
    solve_times,
    select_tickets,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, HISTORY


def resolution_local_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Compute business seconds from creation to the last solve, with DST (`local`) and without (`standard`)."""
    desk = open_helpdesk(spark, source)
    hours = get_local_hours(desk)
    solved_tickets = select_tickets(desk, "created_at").join(
        solve_times(desk[HISTORY]), "ticket_id"
    )
    segments = salted_join(
        build_schedule_versions(desk),
        solved_tickets,
        ["ticket_id"],
        desk.busy_tickets(ASSIGNMENTS),
        "right",
    )

    start = greatest("valid_from", "created_at")
    end = greatest(start, least("valid_until", "solved_at"))
    endpoints = segments.withColumn("sign", explode(array(lit(-1), lit(1))))
    endpoints = endpoints.withColumn(
        "at", to_seconds(when(col("sign") < 0, start).otherwise(end))
    )
    endpoints = hours.open_before(endpoints, col("at"), "local")
    endpoints = hours.local_time(
        endpoints, col("at"), "standard", daylight_saving=False
    )
    endpoints = hours.weekly.open_before(endpoints, col("standard"), "standard")
    return endpoints.groupBy("ticket_id", "solved_at").agg(
        *(
            coalesce_zero(F.sum(col("sign") * col(name))).alias(f"{name}_seconds")
            for name in ("local", "standard")
        )
    )


def arrival_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count new tickets by schedule, local weekday (0 is Sunday) and hour, in total and outside business hours."""
    desk = open_helpdesk(spark, source)
    arrivals = select_tickets(desk, "created_at").join(
        get_first_schedules(desk), "ticket_id"
    )
    return (
        with_local_hour(get_local_hours(desk), arrivals, "created_at")
        .where(col("local_hour").isNotNull())
        .groupBy("schedule_id", "local_weekday", "local_hour")
        .agg(
            count("*").alias("ticket_count"),
            count_if(~col("is_open")).alias("outside_count"),
        )
    )


def with_local_hour(hours: ZonedHours, df: DataFrame, timestamp_col: str) -> DataFrame:
    """Add `local_weekday`, `local_hour` and `is_open` for `timestamp_col`; null for an unknown schedule or time zone."""
    local_seconds = col("_local")
    return (
        hours.weekly.is_open(
            hours.local_time(df, to_seconds(timestamp_col), "_local"),
            local_seconds,
            "is_open",
        )
        .withColumn("local_weekday", floor(pmod(local_seconds, lit(WEEK)) / DAY))
        .withColumn("local_hour", floor(pmod(local_seconds, lit(DAY)) / HOUR))
        .drop("_local")
    )
