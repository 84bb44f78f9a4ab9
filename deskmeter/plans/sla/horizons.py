"""Expand SLA clocks into calendar weeks and business-hours intervals.

A clock uses its ticket's first schedule. Its horizon is the range of weeks needed to cover its target and pauses.
The daylight saving time (DST) offset is evaluated once per week, on Monday 00:00 UTC. Timestamps are represented as
epoch seconds, and weeks as whole weeks since the epoch.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    floor,
    greatest,
    sequence,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import DAY, HOUR, MINUTE, WEEK, from_seconds, to_seconds
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.joins import broadcast_if_small, salted_join
from deskmeter.plans.calendars import validate_schedules
from deskmeter.plans.events import get_first_schedules
from deskmeter.plans.sla.clocks import CLOCK_KEY, get_clock_targets
from deskmeter.plans.sla.pauses import (
    PAUSING_METRICS,
    build_metric_pauses,
    aggregate_pause_totals,
)
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import DAYLIGHT, SCHEDULES, SLA_EVENTS, ZONES


def sla_business_intervals(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the business-hours intervals for each week of each clock's horizon, in DST-adjusted UTC minutes."""
    desk = open_helpdesk(spark, source)
    clocks = get_scheduled_clocks(
        desk,
        get_clock_targets(desk),
        aggregate_pause_totals(build_metric_pauses(desk), run_dates.as_of(as_of)),
    )
    return explode_schedule_intervals(desk, explode_clock_weeks(desk, clocks)).select(
        *CLOCK_KEY,
        "schedule_id",
        "week_number",
        from_seconds(col("week") * WEEK).alias("start_of_week"),
        "time_offset",
        col("opens").alias("start_minute"),
        col("closes").alias("end_minute"),
        clock_start_minute().alias("clock_minute"),
    )


def build_schedule_profiles(desk: Helpdesk) -> DataFrame:
    """Return one row per schedule with its `weekly_minutes`, time zone and `standard_offset` (null if unknown)."""
    validate_schedules(desk)

    def build_lookup() -> DataFrame:
        return (
            desk[SCHEDULES]
            .groupBy(col("id").alias("schedule_id"), "time_zone")
            .agg(
                F.sum(col("end_time_utc") - col("start_time_utc")).alias(
                    "weekly_minutes"
                )
            )
            .join(desk[ZONES], "time_zone", "left")
        )

    return desk.lookup(
        "schedule profiles", [SCHEDULES, ZONES], desk.max_rows(SCHEDULES), build_lookup
    )


def get_scheduled_clocks(
    desk: Helpdesk, targets: DataFrame, pause_totals: DataFrame
) -> DataFrame:
    """Return clocks with a usable schedule, adding the horizon bounds `first_week` and `last_week` in epoch weeks."""
    weeks_needed = F.round(
        (col("target") + coalesce_zero("total_paused")) / col("weekly_minutes")
    ).cast("long")
    paused_minutes = coalesce(
        *(when(col("metric") == metric, col(metric)) for metric in PAUSING_METRICS)
    )
    pivoted_totals = pause_totals.groupBy("ticket_id").agg(
        *(
            F.max(when(col("metric") == metric, col("total_paused"))).alias(metric)
            for metric in PAUSING_METRICS
        )
    )
    ticket_schedules = get_first_schedules(desk).join(
        pivoted_totals, "ticket_id", "left"
    )
    return (
        salted_join(
            targets, ticket_schedules, ["ticket_id"], desk.busy_tickets(SLA_EVENTS)
        )
        .withColumn("total_paused", paused_minutes)
        .drop(*PAUSING_METRICS)
        .join(build_schedule_profiles(desk), "schedule_id")
        .where(col("standard_offset").isNotNull())
        .withColumn("started", to_seconds("sla_applied_at"))
        .withColumn("first_week", floor(col("started") / WEEK))
        .withColumn("last_week", col("first_week") + weeks_needed + 1)
    )


def explode_clock_weeks(desk: Helpdesk, clocks: DataFrame) -> DataFrame:
    """Return one row per scheduled clock and `week`, with the `time_offset` in effect that week."""
    return (
        with_time_offset(
            desk,
            clocks.withColumn("week", explode(sequence("first_week", "last_week"))),
        )
        .withColumn("week_number", col("week") - col("first_week"))
        .drop(
            "time_zone", "standard_offset", "first_week", "last_week", "weekly_minutes"
        )
    )


def with_time_offset(desk: Helpdesk, weeks: DataFrame) -> DataFrame:
    """Add `time_offset`, the UTC offset in hours of the row's time zone during its `week`."""
    dst_periods = desk[DAYLIGHT].select(
        col("time_zone").alias("daylight_zone"),
        to_seconds("daylight_start").alias("daylight_start"),
        to_seconds("daylight_end").alias("daylight_end"),
        "daylight_offset",
    )
    same_zone = col("time_zone") == col("daylight_zone")
    monday_in_dst = (col("week") * WEEK + DAY).between(
        col("daylight_start"), col("daylight_end")
    )
    joined = weeks.join(
        broadcast_if_small(dst_periods, desk.max_rows(DAYLIGHT)),
        same_zone & monday_in_dst,
        "left",
    )
    return joined.select(
        *weeks.columns,
        coalesce("daylight_offset", "standard_offset").alias("time_offset"),
    )


def explode_schedule_intervals(
    desk: Helpdesk, weeks: DataFrame, only: Column | None = None
) -> DataFrame:
    """Expand each week into its schedule's intervals [opens, closes], in UTC minutes.

    If `only` is given, rows that do not satisfy it are kept unexpanded, with null interval bounds.
    """
    intervals = desk[SCHEDULES].select("id", "start_time", "end_time")
    same_schedule = col("schedule_id") == col("id")
    offset_minutes = col("time_offset") * (HOUR // MINUTE)
    return (
        weeks.join(
            broadcast_if_small(intervals, desk.max_rows(SCHEDULES)),
            same_schedule if only is None else same_schedule & only,
            "left",
        )
        .withColumns(
            {
                "opens": col("start_time") - offset_minutes,
                "closes": col("end_time") - offset_minutes,
            }
        )
        .drop(*intervals.columns)
    )


def clock_start_minute() -> Column:
    """Return the minute of the week at which the row's clock starts running in the row's interval."""
    return greatest("opens", minute_in_week("started"))


def minute_in_week(seconds_col: str) -> Column:
    """Convert epoch seconds to minutes since the start of the row's week, truncated toward zero."""
    return ((col(seconds_col) - col("week") * WEEK) / MINUTE).cast("long")


def with_dst_transition_weeks(desk: Helpdesk, clocks: DataFrame) -> DataFrame:
    """Add `switch_weeks`, the weeks in which the row's UTC offset differs from that of the previous week."""

    def build_lookup() -> DataFrame:
        first_dst_week = ceil((to_seconds("daylight_start") - DAY) / WEEK)
        first_standard_week = floor((to_seconds("daylight_end") - DAY) / WEEK) + 1
        transition_weeks = flatten(
            collect_list(array(first_dst_week, first_standard_week))
        )
        return (
            desk[DAYLIGHT]
            .groupBy("time_zone")
            .agg(transition_weeks.alias("switch_weeks"))
        )

    zone_transitions = desk.lookup(
        "switch weeks", [DAYLIGHT], desk.max_rows(DAYLIGHT), build_lookup
    )
    return clocks.join(zone_transitions, "time_zone", "left").withColumn(
        "switch_weeks", coalesce("switch_weeks", array())
    )
