"""Audits that break down a ticket's business minutes and flag metrics that are sensitive to schedule selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from deskmeter.functions.times import minute_of_week, add_seconds, rounded_minutes
from deskmeter.operators.joins import broadcast_if_small, salted_join
from deskmeter.operators.temporal import as_of_join, join_latest_before, change_entry
from deskmeter.operators.weekly_hours import split_by_week
from deskmeter.plans.calendars import build_standard_intervals
from deskmeter.plans.events import (
    get_schedule_assignments,
    get_event_times,
    first_replies,
    get_schedule_changes,
    build_schedule_versions,
    solve_times,
    get_status_writes,
    select_tickets,
)
from deskmeter.plans.metrics.durations import (
    DURATION_EVENTS,
    business_column,
    minute_columns,
    with_durations,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, COMMENTS, HISTORY, SCHEDULES
from deskmeter.vocabulary import ScheduleMode
from deskmeter.workspace import materialize_as_table

_EVENT_NAMES = {
    "replied_at": "first_reply",
    "first_solved_at": "first_solve",
    "solved_at": "last_solve",
}


def schedule_before_event(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest schedule assigned before each ticket's first reply, first solve and last solve, keeping ties."""
    desk = open_helpdesk(spark, source)
    event_times = first_replies(desk, desk[COMMENTS]).join(
        solve_times(desk[HISTORY]), "ticket_id", "full"
    )
    unpivoted = event_times.withColumnsRenamed(_EVENT_NAMES).unpivot(
        "ticket_id", None, "event_name", "event_at"
    )
    events = materialize_as_table(unpivoted.dropna())
    hot_keys = desk.busy_tickets(ASSIGNMENTS)
    assignments = get_schedule_assignments(desk).withColumnRenamed("at", "assigned_at")
    joined = join_latest_before(
        events,
        assignments,
        ["ticket_id"],
        "event_at",
        "assigned_at",
        keep_ties=True,
        hot=hot_keys,
    )
    return joined.dropna().select(
        "ticket_id", "event_name", "schedule_id", "event_at", "assigned_at"
    )


def resolution_business_periods(spark: SparkSession, source: Source) -> DataFrame:
    """Return the business-hours intervals that contribute to each ticket's multi-schedule full resolution time."""
    desk = open_helpdesk(spark, source)
    solved_tickets = solve_times(desk[HISTORY]).join(select_tickets(desk), "ticket_id")
    segments = salted_join(
        build_schedule_versions(desk),
        solved_tickets,
        ["ticket_id"],
        desk.busy_tickets(ASSIGNMENTS),
    ).withColumns(
        {
            "begins": minute_of_week("valid_from"),
            "lasts": rounded_minutes("valid_from", least("valid_until", "solved_at")),
        }
    )
    start = greatest("part_start", "opens")
    end = least("part_end", "closes")
    return (
        split_by_week(segments, col("begins"), col("lasts"))
        .join(
            broadcast_if_small(
                build_standard_intervals(desk), desk.max_rows(SCHEDULES)
            ),
            "schedule_id",
        )
        .where(start < end)
        .select(
            "ticket_id",
            col("valid_from").alias("assigned_at"),
            "schedule_id",
            "week_number",
            start.alias("start_minute"),
            end.alias("end_minute"),
            (end - start).alias("scheduled_minutes"),
        )
    )


def schedule_mode_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the reply and resolution times whose business minutes differ between the two schedule modes."""
    desk = open_helpdesk(spark, source)
    single_mode_durations = (
        with_durations(
            desk, get_event_times(desk), ScheduleMode.SINGLE, *DURATION_EVENTS
        )
        .withColumnsRenamed(
            {
                business_column(duration): f"single_{duration}"
                for duration in DURATION_EVENTS
            }
        )
        .drop(*minute_columns(*DURATION_EVENTS))
    )
    comparisons = [
        struct(
            lit(duration.removesuffix("_time")).alias("metric"),
            col(f"single_{duration}").alias("single_minutes"),
            col(business_column(duration)).alias("multi_minutes"),
        )
        for duration in DURATION_EVENTS
    ]
    schedule_counts = (
        get_schedule_assignments(desk)
        .groupBy("ticket_id")
        .agg(count_distinct("schedule_id").alias("schedule_count"))
    )
    return (
        with_durations(
            desk, single_mode_durations, ScheduleMode.MULTIPLE, *DURATION_EVENTS
        )
        .select("ticket_id", inline(array(*comparisons)))
        .where(~col("single_minutes").eqNullSafe(col("multi_minutes")))
        .withColumn("drift_minutes", col("single_minutes") - col("multi_minutes"))
        .join(schedule_counts, "ticket_id")
    )


def schedule_race_audit(
    spark: SparkSession, source: Source, within_seconds: int = 5
) -> DataFrame:
    """Find solves followed by a schedule change within `within_seconds`, where metrics depend on event ordering."""
    desk = open_helpdesk(spark, source)
    solves = get_status_writes(desk[HISTORY], "solved").select(
        "ticket_id", col("at").alias("solved_at")
    )
    solve_offsets = solves.withColumn(
        "offset", explode(array(lit(-1), lit(within_seconds)))
    )
    changes = get_schedule_changes(desk).withColumn(
        "assigned_at", change_entry(col("at"))
    )
    is_after = col("offset") >= 0
    return (
        as_of_join(
            solve_offsets,
            add_seconds("solved_at", col("offset")),
            changes,
            desk.busy_tickets(HISTORY, ASSIGNMENTS),
        )
        .groupBy("ticket_id", "solved_at")
        .agg(
            F.max(when(~is_after, col("schedule_id"))).alias("schedule_before"),
            F.max(when(is_after, col("schedule_id"))).alias("schedule_after"),
            F.max("assigned_at").alias("changed_at"),
        )
        .where(col("schedule_before") != col("schedule_after"))
    )
