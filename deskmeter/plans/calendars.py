"""Convert the helpdesk's business schedules into inputs for the opening-hours operators."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql.functions import col, greatest, lag, least, lit

from deskmeter.functions.times import MINUTE, MINUTES_PER_WEEK, WEEK
from deskmeter.operators.weekly_hours import WeeklyHours, build_coverage_intervals
from deskmeter.operators.zoned_hours import ZonedHours
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import DAYLIGHT, SCHEDULES, ZONES, SchemaError
from deskmeter.vocabulary import OverlapRule


def validate_schedules(helpdesk: Helpdesk) -> None:
    """Raise `SchemaError` if two rows of a schedule overlap, since the overlapping minutes would be ambiguous."""

    def find_first_overlap() -> Row | None:
        previous_end = lag("end_time").over(
            Window.partitionBy("id").orderBy("start_time", "end_time")
        )
        return (
            helpdesk[SCHEDULES]
            .withColumn("overlaps", col("start_time") < previous_end)
            .where("overlaps")
            .first()
        )

    if row := helpdesk.measured("overlap", [SCHEDULES], find_first_overlap):
        raise SchemaError(
            f"{SCHEDULES}: rows of schedule {row.id} overlap at minute {row.start_time} of the week"
        )


def build_standard_intervals(helpdesk: Helpdesk) -> DataFrame:
    """Return (schedule_id, opens, closes) intervals in UTC minutes at the standard offset, clipped to the UTC week.

    The intervals can overlap only if the helpdesk uses `OverlapRule.SUM`.
    """
    if helpdesk.overlaps == OverlapRule.REFUSE:
        validate_schedules(helpdesk)
    clipped_df = helpdesk[SCHEDULES].select(
        col("id").alias("schedule_id"),
        greatest("start_time_utc", lit(0)).alias("opens"),
        least("end_time_utc", lit(MINUTES_PER_WEEK)).alias("closes"),
    )
    shifts_df = clipped_df.where(col("opens") <= col("closes"))
    return (
        build_coverage_intervals(shifts_df).drop("coverage")
        if helpdesk.overlaps == OverlapRule.MERGE
        else shifts_df
    )


def get_standard_hours(helpdesk: Helpdesk) -> WeeklyHours:
    """Return the opening hours used for the published business minutes, which ignore daylight saving time."""
    max_rows = helpdesk.max_rows(SCHEDULES) * (
        1 if helpdesk.overlaps == OverlapRule.REFUSE else 2
    )

    def build_lookup() -> DataFrame:
        intervals_df = build_standard_intervals(helpdesk)
        disjoint_df = (
            build_coverage_intervals(intervals_df)
            if helpdesk.overlaps == OverlapRule.SUM
            else intervals_df
        )
        return WeeklyHours.of(disjoint_df, MINUTES_PER_WEEK, max_rows).lookup

    lookup_df = helpdesk.lookup(
        ("standard hours", helpdesk.overlaps), [SCHEDULES], 2 * max_rows, build_lookup
    )
    return WeeklyHours(lookup_df, MINUTES_PER_WEEK)


def get_wall_clock_hours(helpdesk: Helpdesk) -> WeeklyHours:
    """Return the opening hours in each schedule's local time, in seconds."""
    validate_schedules(helpdesk)
    max_rows = helpdesk.max_rows(SCHEDULES)

    def build_lookup() -> DataFrame:
        intervals_df = helpdesk[SCHEDULES].select(
            col("id").alias("schedule_id"),
            (col("start_time") * MINUTE).alias("opens"),
            (col("end_time") * MINUTE).alias("closes"),
        )
        return WeeklyHours.of(intervals_df, WEEK, max_rows).lookup

    return WeeklyHours(
        helpdesk.lookup("wall clock hours", [SCHEDULES], 2 * max_rows, build_lookup),
        WEEK,
    )


def get_local_hours(helpdesk: Helpdesk) -> ZonedHours:
    """Return the opening hours adjusted for time zone and daylight saving time, with second precision."""
    zones_df = (
        helpdesk[SCHEDULES]
        .select(col("id").alias("schedule_id"), "time_zone")
        .distinct()
    )
    return ZonedHours.of(
        get_wall_clock_hours(helpdesk),
        zones_df.join(helpdesk[ZONES], "time_zone"),
        helpdesk[DAYLIGHT],
    )
