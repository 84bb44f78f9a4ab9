"""Time slices with a constant status and schedule, from which wait times are aggregated."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from deskmeter.dates import run_dates
from deskmeter.functions.times import WEEK, to_utc_date, add_seconds, truncate
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.weekly_hours import split_by_week
from deskmeter.plans.calendars import get_standard_hours
from deskmeter.plans.events import build_schedule_versions
from deskmeter.plans.metrics.waits import build_status_slices, with_business_minutes
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.vocabulary import UNSOLVED_STATUSES


def schedule_validity_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's distinct schedule assignments in order, with their validity intervals."""
    return build_schedule_versions(open_helpdesk(spark, source))


def status_schedule_slices(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each interval between a ticket's status updates or schedule assignments, in calendar and business minutes."""
    as_of = run_dates.as_of(as_of)
    desk = open_helpdesk(spark, source)
    slices = (
        build_status_slices(desk, as_of)
        .where(col("calendar_minutes").isNotNull())
        .drop("status_before")
    )
    return with_business_minutes(desk, slices).withColumn(
        "business_minutes", coalesce_zero("business_minutes")
    )


def status_weekly_minutes(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate time in unsolved statuses by week, schedule and status, splitting slices at week boundaries."""
    desk = open_helpdesk(spark, source)
    unsolved_slices = build_status_slices(desk, run_dates.as_of(as_of)).where(
        col("status").isin(*UNSOLVED_STATUSES)
    )
    weekly_slices = split_by_week(
        unsolved_slices, col("start_minute"), col("calendar_minutes")
    )
    duration = col("part_end") - col("part_start")
    week_start = to_utc_date(
        add_seconds(truncate("slice_start", WEEK), col("week_number") * WEEK)
    )
    return (
        get_standard_hours(desk)
        .measure(weekly_slices, col("part_start"), {"business_minutes": duration})
        .groupBy(week_start.alias("week_start"), "schedule_id", "status")
        .agg(
            count_distinct("ticket_id").alias("ticket_count"),
            F.sum(duration).alias("calendar_minutes"),
            F.sum(coalesce_zero("business_minutes")).alias("business_minutes"),
        )
    )
