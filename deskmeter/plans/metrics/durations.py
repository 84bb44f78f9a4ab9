"""Calendar and business minutes until a ticket's first reply, first solve and last solve.

In multi-schedule mode, time is measured from the ticket's first schedule assignment, and each assignment's schedule
applies during its validity interval. In single-schedule mode, time is measured from creation, and the schedule in
effect just before the event applies throughout. Minutes are rounded per interval, never after summing.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from deskmeter.functions.times import minute_of_week, rounded_minutes
from deskmeter.functions.values import strict_least
from deskmeter.operators.joins import salted_join
from deskmeter.plans.calendars import get_standard_hours
from deskmeter.plans.events import (
    get_schedule_assignments,
    get_field_writes,
    first_replies,
    build_schedule_versions,
    solve_times,
    select_tickets,
)
from deskmeter.sources.catalog import publish
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, COMMENTS, HISTORY
from deskmeter.vocabulary import ScheduleMode

# Maps each duration to the timestamp column of the event that ends it.
DURATION_EVENTS = {
    "reply_time": "replied_at",
    "first_resolution_time": "first_solved_at",
    "full_resolution_time": "solved_at",
}


def reply_time_multi(spark: SparkSession, source: Source) -> DataFrame:
    """Publish `reply_time`: minutes to the first staff reply across all of a ticket's schedules."""
    return publish(
        reply_time(open_helpdesk(spark, source), ScheduleMode.MULTIPLE), "reply_time"
    )


def reply_time_single(spark: SparkSession, source: Source) -> DataFrame:
    """Publish `reply_time`: minutes from creation to the first staff reply using a single schedule."""
    return publish(
        reply_time(open_helpdesk(spark, source), ScheduleMode.SINGLE), "reply_time"
    )


def first_resolution_multi(spark: SparkSession, source: Source) -> DataFrame:
    """Publish `first_resolution_time`: minutes to the first solve across all of a ticket's schedules."""
    return publish(
        first_resolution(open_helpdesk(spark, source), ScheduleMode.MULTIPLE),
        "first_resolution_time",
    )


def first_resolution_single(spark: SparkSession, source: Source) -> DataFrame:
    """Publish `first_resolution_time`: minutes from creation to the first solve using a single schedule."""
    return publish(
        first_resolution(open_helpdesk(spark, source), ScheduleMode.SINGLE),
        "first_resolution_time",
    )


def full_resolution_multi(spark: SparkSession, source: Source) -> DataFrame:
    """Minutes to the last solve across all of a ticket's schedules, published as `full_resolution_time`."""
    return publish(
        full_resolution(open_helpdesk(spark, source), ScheduleMode.MULTIPLE),
        "full_resolution_time",
    )


def full_resolution_single(spark: SparkSession, source: Source) -> DataFrame:
    """Minutes from creation to the last solve by one schedule, published as `full_resolution_time`."""
    return publish(
        full_resolution(open_helpdesk(spark, source), ScheduleMode.SINGLE),
        "full_resolution_time",
    )


def first_assignment_time(
    spark: SparkSession, source: Source, mode: ScheduleMode = ScheduleMode.MULTIPLE
) -> DataFrame:
    """Return the minutes until each ticket's first assignee, measured like reply time; null if never assigned."""
    desk = open_helpdesk(spark, source)
    assignee_writes = get_field_writes(desk[HISTORY], "assignee_id").dropna()
    first_assignments = assignee_writes.groupBy("ticket_id").agg(
        F.min("at").alias("taken_at")
    )
    per_ticket = select_tickets(desk, "created_at").join(
        first_assignments, "ticket_id", "left"
    )
    return with_durations_until(
        desk, per_ticket, mode, {"first_assignment_time": "taken_at"}
    ).drop("created_at")


def reply_time(desk: Helpdesk, mode: ScheduleMode) -> DataFrame:
    """Return the reply time of every ticket; the minutes are null for tickets without a staff reply."""
    replies = desk.per_ticket(COMMENTS, partial(first_replies, desk))
    per_ticket = select_tickets(desk, "created_at").join(replies, "ticket_id", "left")
    return with_durations(desk, per_ticket, mode, "reply_time").select(
        "ticket_id", *minute_columns("reply_time")
    )


def first_resolution(desk: Helpdesk, mode: ScheduleMode) -> DataFrame:
    """Return the first resolution time of each ticket that matches `has_resolution_row`."""
    return _build_resolution_table(desk, mode, "first_resolution_time")


def full_resolution(desk: Helpdesk, mode: ScheduleMode) -> DataFrame:
    """Return the full resolution time of each ticket that matches `has_resolution_row`."""
    return _build_resolution_table(desk, mode, "full_resolution_time")


def _build_resolution_table(
    desk: Helpdesk, mode: ScheduleMode, duration: str
) -> DataFrame:
    per_ticket = select_tickets(desk, "created_at").join(
        desk.per_ticket(HISTORY, solve_times), "ticket_id", "left"
    )
    eligible = per_ticket.where(has_resolution_row(mode)).select(
        "ticket_id", "created_at", DURATION_EVENTS[duration]
    )
    return with_durations(desk, eligible, mode, duration).select(
        "ticket_id", *minute_columns(duration)
    )


def has_resolution_row(mode: ScheduleMode) -> Column:
    """Return the resolution tables' filter: all tickets in single-schedule mode, only solved tickets otherwise."""
    return col("solved_at").isNotNull() if mode == ScheduleMode.MULTIPLE else lit(True)


def calendar_column(duration: str) -> str:
    """Return the name of a duration's calendar minutes column."""
    return f"{duration}_in_calendar_minutes"


def business_column(duration: str) -> str:
    """Return the name of a duration's business minutes column."""
    return f"{duration}_in_business_minutes"


def minute_columns(*durations: str) -> list[str]:
    """Return the calendar and business column names of each duration."""
    return [
        name_fn(duration)
        for duration in durations
        for name_fn in (calendar_column, business_column)
    ]


def with_durations(
    desk: Helpdesk, per_ticket: DataFrame, mode: ScheduleMode, *durations: str
) -> DataFrame:
    """Apply `with_durations_until` to the given durations from `DURATION_EVENTS`."""
    return with_durations_until(
        desk,
        per_ticket,
        mode,
        {duration: DURATION_EVENTS[duration] for duration in durations},
    )


def with_durations_until(
    desk: Helpdesk, per_ticket: DataFrame, mode: ScheduleMode, events: Mapping[str, str]
) -> DataFrame:
    """Add the `minute_columns` of several durations in one pass. `events` maps each duration to its end time column.

    `per_ticket` must have one row per ticket, with `created_at` and those columns. Business minutes are null if the
    measured interval does not overlap business hours.
    """
    measure_fn = {
        ScheduleMode.MULTIPLE: _measure_by_assignment,
        ScheduleMode.SINGLE: _measure_by_last_schedule,
    }[mode]
    sum_exprs = [F.sum(name).alias(name) for name in minute_columns(*events)]
    return (
        measure_fn(desk, per_ticket, events)
        .groupBy("ticket_id")
        .agg(*_passthrough_aggregates(per_ticket), *sum_exprs)
    )


def _passthrough_aggregates(per_ticket: DataFrame) -> list[Column]:
    return [
        F.max(name).alias(name) for name in per_ticket.columns if name != "ticket_id"
    ]


def _measure_by_assignment(
    desk: Helpdesk, per_ticket: DataFrame, events: Mapping[str, str]
) -> DataFrame:
    versions = build_schedule_versions(desk).select(
        "ticket_id", "schedule_id", "valid_from", "valid_until"
    )
    intervals = salted_join(
        versions, per_ticket, ["ticket_id"], desk.busy_tickets(ASSIGNMENTS), "right"
    ).withColumns(
        {
            calendar_column(duration): rounded_minutes(
                "valid_from", strict_least(col("valid_until"), col(event))
            )
            for duration, event in events.items()
        }
    )
    lengths = {
        business_column(duration): col(calendar_column(duration)) for duration in events
    }
    return get_standard_hours(desk).measure(
        intervals, minute_of_week("valid_from"), lengths
    )


def _measure_by_last_schedule(
    desk: Helpdesk, per_ticket: DataFrame, events: Mapping[str, str]
) -> DataFrame:
    """Measure each duration using the latest prior schedule.

    Tied schedules each count in full. If there is no prior schedule, calendar minutes still count once.
    """
    ticket_schedules = join_prior_schedules(desk, per_ticket, *events.values())
    ticket_window = Window.partitionBy("ticket_id")
    is_fallback = col("schedule_id").eqNullSafe(
        F.min("schedule_id").over(ticket_window)
    )
    calendar_exprs, business_exprs = {}, {}
    for duration, event in events.items():
        is_active = col(assigned_at_column(event)).isNotNull()
        is_counted = is_active | (is_fallback & ~bool_or(is_active).over(ticket_window))
        calendar_exprs[calendar_column(duration)] = when(
            is_counted, rounded_minutes("created_at", event)
        )
        business_exprs[business_column(duration)] = when(
            is_active, col(calendar_column(duration))
        )
    return get_standard_hours(desk).measure(
        ticket_schedules.withColumns(calendar_exprs),
        minute_of_week("created_at"),
        business_exprs,
    )


def assigned_at_column(event: str) -> str:
    """Return the name of the column that `join_prior_schedules` adds for an event."""
    return f"assigned_before_{event}"


def join_prior_schedules(
    desk: Helpdesk, per_ticket: DataFrame, *events: str
) -> DataFrame:
    """Return one row per ticket and `schedule_id` ever assigned to it, with a null schedule if it had none.

    For each event column, `assigned_at_column(event)` holds the time of the ticket's last assignment strictly before
    the event. It is set on the schedules assigned at that time and null on the others.
    """
    ticket_window = Window.partitionBy("ticket_id")
    hot_tickets = desk.busy_tickets(ASSIGNMENTS)
    prior_times = {
        assigned_at_column(event): when(col("at") < col(event), col("at"))
        for event in events
    }
    return (
        salted_join(
            hot_tickets.without_mass_copies(get_schedule_assignments(desk)),
            per_ticket,
            ["ticket_id"],
            hot_tickets,
            "right",
        )
        .groupBy("ticket_id", "schedule_id")
        .agg(
            *_passthrough_aggregates(per_ticket),
            *(F.max(at).alias(name) for name, at in prior_times.items()),
        )
        .withColumns(
            {
                name: when(col(name) == F.max(name).over(ticket_window), col(name))
                for name in prior_times
            }
        )
    )
