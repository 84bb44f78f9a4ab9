"""Per-ticket time spent waiting for the requester (agent wait), waiting for staff (requester wait) and on hold."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal, minute_of_week, rounded_minutes
from deskmeter.functions.values import coalesce_zero, wait_time_for_status
from deskmeter.operators.joins import salted_join
from deskmeter.operators.temporal import combine, build_state_intervals
from deskmeter.operators.timeline import previous
from deskmeter.plans.calendars import get_standard_hours
from deskmeter.plans.events import (
    get_field_changes,
    is_reopen,
    get_schedule_changes,
    solve_times,
    select_tickets,
)
from deskmeter.plans.metrics.durations import (
    assigned_at_column,
    business_column,
    calendar_column,
    minute_columns,
    join_prior_schedules,
)
from deskmeter.sources.catalog import publish
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, HISTORY
from deskmeter.vocabulary import WAIT_STATUSES, ScheduleMode

WAIT_COLUMNS = minute_columns(*(f"{wait_type}_time" for wait_type in WAIT_STATUSES))


def wait_times_multi(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Publish `wait_times`: wait minutes using the schedule in effect during each interval."""
    as_of = run_dates.as_of(as_of)
    return publish(
        wait_times(open_helpdesk(spark, source), ScheduleMode.MULTIPLE, as_of),
        "wait_times",
    )


def wait_times_single(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Publish `wait_times`: wait minutes using the schedule in effect just before the last solve."""
    return publish(
        wait_times(
            open_helpdesk(spark, source), ScheduleMode.SINGLE, run_dates.as_of(as_of)
        ),
        "wait_times",
    )


def wait_times(desk: Helpdesk, mode: ScheduleMode, as_of: datetime) -> DataFrame:
    """Return wait times per ticket. Multi-schedule mode omits tickets with no time in a status while on a schedule."""
    return select_wait_times(compute_status_totals(desk, mode, as_of))


def select_wait_times(status_totals: DataFrame) -> DataFrame:
    """Select the `wait_times` table from the output of `compute_status_totals`."""
    return status_totals.where(
        col(calendar_column("agent_wait_time")).isNotNull()
    ).select("ticket_id", *WAIT_COLUMNS)


def compute_status_totals(
    desk: Helpdesk, mode: ScheduleMode, as_of: datetime
) -> DataFrame:
    """Compute the metrics that depend on status order, `WAIT_COLUMNS` and `reopens`, in one pass."""
    totals_fn = {
        ScheduleMode.MULTIPLE: _totals_by_assignment,
        ScheduleMode.SINGLE: _totals_by_last_schedule,
    }[mode]
    return totals_fn(desk, as_of)


def build_status_slices(desk: Helpdesk, as_of: datetime) -> DataFrame:
    """Split each ticket's timeline into slices at every status write and schedule assignment.

    `calendar_minutes` is null for slices that have zero length or lack a status or schedule.
    """
    changes = combine(
        get_field_changes(desk[HISTORY], "status"), get_schedule_changes(desk)
    )
    hot_tickets = desk.busy_tickets(HISTORY, ASSIGNMENTS)
    return to_status_slices(
        build_state_intervals(
            changes,
            hot_tickets,
            timestamp_literal(as_of),
            status_before=previous(col("status")),
        ),
        "ticket_id",
    )


def to_status_slices(intervals: DataFrame, *keys: str) -> DataFrame:
    """Convert `build_state_intervals` output with `status`, `schedule_id` and `status_before` to status slices."""
    is_measurable = (
        col("status").isNotNull()
        & col("schedule_id").isNotNull()
        & (col("start") < col("end"))
    )
    return intervals.select(
        *keys,
        col("start").alias("slice_start"),
        col("end").alias("slice_end"),
        col("status.value").alias("status"),
        col("schedule_id.value").alias("schedule_id"),
        minute_of_week("start").alias("start_minute"),
        when(is_measurable, rounded_minutes("start", "end")).alias("calendar_minutes"),
        col("status_before.value").alias("status_before"),
    )


def with_business_minutes(desk: Helpdesk, slices: DataFrame) -> DataFrame:
    """Add `business_minutes` to slices; null for slices that do not overlap business hours."""
    return get_standard_hours(desk).measure(
        slices, col("start_minute"), {"business_minutes": col("calendar_minutes")}
    )


def _totals_by_assignment(desk: Helpdesk, as_of: datetime) -> DataFrame:
    return (
        with_business_minutes(desk, build_status_slices(desk, as_of))
        .groupBy("ticket_id")
        .agg(*slice_aggregates())
    )


def _totals_by_last_schedule(desk: Helpdesk, as_of: datetime) -> DataFrame:
    """Compute status totals using the latest schedule before the last solve.

    Tied schedules each count in full. Unsolved tickets have no such schedule, so they have no business minutes.
    """
    hot_tickets = desk.busy_tickets(HISTORY, ASSIGNMENTS)
    changes = get_field_changes(desk[HISTORY], "status")
    slices = build_state_intervals(
        changes,
        hot_tickets,
        timestamp_literal(as_of),
        status_before=previous(col("status")),
    ).select(
        "ticket_id",
        col("status.value").alias("status"),
        minute_of_week("start").alias("start_minute"),
        rounded_minutes("start", "end").alias("calendar_minutes"),
        col("status_before.value").alias("status_before"),
    )
    active_schedules = (
        join_prior_schedules(
            desk,
            desk.per_ticket(HISTORY, solve_times).select("ticket_id", "solved_at"),
            "solved_at",
        )
        .where(col(assigned_at_column("solved_at")).isNotNull())
        .select("ticket_id", "schedule_id")
    )
    totals = (
        with_business_minutes(
            desk,
            salted_join(slices, active_schedules, ["ticket_id"], hot_tickets, "left"),
        )
        .groupBy("ticket_id", "schedule_id")
        .agg(*slice_aggregates())
        .groupBy("ticket_id")
        .agg(
            F.max("reopens").alias("reopens"),
            *(F.sum(name).alias(name) for name in WAIT_COLUMNS),
        )
    )
    calendar_columns = [
        calendar_column(f"{wait_type}_time") for wait_type in WAIT_STATUSES
    ]
    return (
        select_tickets(desk)
        .join(totals, "ticket_id", "left")
        .withColumns({name: coalesce_zero(name) for name in calendar_columns})
    )


def slice_aggregates() -> list[Column]:
    """Return expressions that aggregate slices with business minutes to `reopens` and the `WAIT_COLUMNS`."""
    status = col("status")
    agg_exprs = [count_if(is_reopen(col("status_before"), status)).alias("reopens")]
    for wait_type in WAIT_STATUSES:
        for minutes_column, name_fn in (
            ("calendar_minutes", calendar_column),
            ("business_minutes", business_column),
        ):
            agg_exprs.append(
                F.sum(
                    wait_time_for_status(wait_type, status, col(minutes_column))
                ).alias(name_fn(f"{wait_type}_time"))
            )
    return agg_exprs
