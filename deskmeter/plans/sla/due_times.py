"""Exact SLA deadlines: every pause stops the clock, and DST transitions apply at their exact time.

Timestamps are first mapped to a time axis (the `dial` column) that advances only while a clock can run: cumulative
business seconds for business-hours clocks, calendar seconds for the others. A clock is due when its axis position,
minus the time paused so far, has advanced by its target. Two ordered scans over the union of clocks and pauses find
that point, regardless of how far ahead it is or how many pauses precede it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, inline, lit, struct, when

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    MINUTE,
    from_seconds,
    timestamp_literal,
    to_seconds,
    elapsed_units,
)
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import HotKeys
from deskmeter.operators.joins import salted_join
from deskmeter.operators.temporal import combine
from deskmeter.operators.timeline import Timeline, running_max, running_sum
from deskmeter.operators.zoned_hours import ZonedHours
from deskmeter.plans.calendars import get_local_hours
from deskmeter.plans.events import get_first_schedules
from deskmeter.plans.sla.breaches import with_breach_time
from deskmeter.plans.sla.clocks import CLOCK_KEY, TARGET_COLUMNS, get_clock_targets
from deskmeter.plans.sla.ledger import Ledger
from deskmeter.plans.sla.pauses import PAUSE_KEY, PAUSING_METRICS, build_metric_pauses
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, SLA_EVENTS
from deskmeter.vocabulary import END_OF_TIME
from deskmeter.workspace import materialize

# Clocks with the same key share a time axis and the same pauses.
_TIME_AXIS_KEY = [*PAUSE_KEY, "business_hours"]


def sla_due_times_precise(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each clock's `due_at` to the second; null if it is paused indefinitely or lacks a required schedule."""
    desk = open_helpdesk(spark, source)
    return _compute_due_times(desk, get_clock_targets(desk), build_metric_pauses(desk))


def sla_deadline_drift(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return clocks whose published breach time is at least a minute off the exact deadline, or that have no deadline."""
    desk = open_helpdesk(spark, source)
    ledger = Ledger.of(desk, get_clock_targets(desk), run_dates.as_of(as_of))
    drift = elapsed_units("due_at", "breach_time", MINUTE)
    return (
        with_breach_time(ledger.exhausted_clocks())
        .join(
            _compute_due_times(
                desk, ledger.clocks.select(*TARGET_COLUMNS), ledger.pauses
            ),
            list(CLOCK_KEY),
        )
        .where(~drift.eqNullSafe(0))
        .select(
            *CLOCK_KEY,
            "sla_policy_id",
            "breach_time",
            "due_at",
            drift.alias("drift_minutes")
        )
    )


def with_elapsed_seconds(
    desk: Helpdesk,
    clocks: DataFrame,
    until: Column,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Add each clock's `schedule_id` and elapsed `used_seconds` as of `until`; null if it lacks a required schedule.

    If given, `metrics` filters the clocks. When none of those metrics can pause, the elapsed time is the difference
    between two axis positions, so the ordered scan is skipped.
    """
    endpoints = {-1: col("sla_applied_at"), 1: greatest("sla_applied_at", until)}
    if metrics is not None:
        clocks = clocks.where(col("metric").isin(*metrics))
        if set(metrics).isdisjoint(PAUSING_METRICS):
            hours = get_local_hours(desk)
            with_start = _with_axis_position(
                hours, _with_schedule(desk, clocks), endpoints[-1], "_started"
            )
            with_end = _with_axis_position(
                hours, with_start, endpoints[1], "used_seconds"
            )
            return with_end.withColumn(
                "used_seconds", col("used_seconds") - col("_started")
            ).drop("_started")
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS)
    clocks = _materialize_scheduled_clocks(desk, clocks)
    exploded_endpoints = inline(
        array(
            *(
                struct(lit(sign).alias("sign"), ts.alias("at"))
                for sign, ts in endpoints.items()
            )
        )
    )
    return (
        _compute_unpaused_positions(
            get_local_hours(desk),
            clocks.select("*", exploded_endpoints),
            build_metric_pauses(desk),
            hot_keys,
        )
        .where(col("sign").isNotNull())
        .groupBy(*clocks.columns)
        .agg(F.sum(col("sign") * col("position")).alias("used_seconds"))
    )


def _compute_due_times(
    desk: Helpdesk, targets: DataFrame, pauses: DataFrame
) -> DataFrame:
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS)
    hours = get_local_hours(desk)
    clock_starts = _materialize_scheduled_clocks(
        desk, targets.drop("sla_policy_id")
    ).withColumn("at", col("sla_applied_at"))
    deadline = coalesce_zero(col("position") + coalesce_zero("target") * MINUTE)
    positions = _compute_unpaused_positions(
        hours, clock_starts, pauses, hot_keys
    ).withColumn("position", deadline)
    due_times = hours.instant_reaching(
        _compute_due_positions(positions, hot_keys), col("due_dial"), "due"
    )
    due_at = from_seconds(
        when(col("business_hours"), col("due")).otherwise(col("due_dial"))
    )
    return due_times.select(
        *CLOCK_KEY, "sla_applied_at", "target", due_at.alias("due_at")
    )


def _materialize_scheduled_clocks(desk: Helpdesk, clocks: DataFrame) -> DataFrame:
    return materialize(_with_schedule(desk, clocks))


def _with_schedule(desk: Helpdesk, clocks: DataFrame) -> DataFrame:
    joined = salted_join(
        clocks,
        get_first_schedules(desk),
        ["ticket_id"],
        desk.busy_tickets(SLA_EVENTS),
        "left",
    )
    return joined.withColumn("business_hours", col("business_hours").eqNullSafe(True))


def _with_axis_position(
    hours: ZonedHours, df: DataFrame, timestamp: Column, output_col: str
) -> DataFrame:
    position = when(col("business_hours"), col(output_col)).otherwise(
        to_seconds(timestamp)
    )
    return hours.open_before(df, to_seconds(timestamp), output_col).withColumn(
        output_col, position
    )


def _compute_unpaused_positions(
    hours: ZonedHours, clock_events: DataFrame, pauses: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Map pauses and clock events (timestamped by `at`) to a `position` on the time axis, excluding paused time.

    Each pause collapses to a single `position`. Pause rows also get `delay`, the cumulative paused axis time through
    the end of that pause.
    """
    axes = (
        clock_events.where(col("metric").isin(*PAUSING_METRICS))
        .select(*_TIME_AXIS_KEY, "schedule_id")
        .distinct()
    )
    pauses = _with_axis_position(
        hours,
        salted_join(pauses, axes, PAUSE_KEY, hot_keys),
        col("resume_time"),
        "resumes",
    )
    events = _with_axis_position(
        hours,
        combine(clock_events, pauses.withColumn("at", col("pause_time"))),
        col("at"),
        "dial",
    )
    remaining_pause = greatest(col("paused_until") - col("dial"), lit(0))
    return (
        Timeline.of(events, _TIME_AXIS_KEY, ["at"], hot_keys)
        .scan(
            paused=running_sum(col("resumes") - col("dial")),
            paused_until=running_max(col("resumes")),
        )
        .rows()
        .withColumn("position", col("dial") - col("paused") + remaining_pause)
        .withColumn("delay", when(col("pause_time").isNotNull(), col("paused")))
        .drop("at", "pause_time", "resumes", "dial", "paused", "paused_until")
    )


def _compute_due_positions(positions: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Compute `due_dial` by shifting each deadline by the pauses strictly before it; null after an open-ended pause."""
    if hot_keys:
        positions = materialize(positions)
    position = col("position")
    is_reachable = ~col("resume_time").eqNullSafe(timestamp_literal(END_OF_TIME))
    return (
        Timeline.of(
            positions,
            _TIME_AXIS_KEY,
            ["position", "delay"],
            hot_keys.cut_along(positions, position),
            position,
        )
        .scan(
            delayed=running_max(col("delay")),
            resume_time=running_max(col("resume_time")),
        )
        .rows()
        .where(col("instance_id").isNotNull())
        .withColumn("due_dial", when(is_reachable, position + coalesce_zero("delayed")))
    )
