"""Ticket handling time, computed from timers that may overlap.

Each user has a cumulative meter that increases at a rate of 1 / n while they work on n tickets. A ticket's share is the
increase in that meter between each start and the next stop of work on it, which avoids a self-join on the timers.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    struct,
    try_divide,
    when,
)

from deskmeter.functions.times import to_seconds
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import HotKeys, find_hot_keys
from deskmeter.operators.joins import skew_join
from deskmeter.operators.temporal import combine, compute_concurrency_deltas
from deskmeter.operators.timeline import Timeline, previous, running_sum
from deskmeter.plans.events import get_status_writes
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, TIME_ENTRIES
from deskmeter.workspace import materialize

# Running totals are subtracted from one another, so use a decimal to avoid floating-point error.
_ACCUMULATOR_TYPE = "decimal(27, 12)"


def ticket_handling_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket's logged seconds, actual handling seconds, and handling seconds after its first solve.

    A user's time is split equally among the tickets on which they have a timer running. Timers with a null user or
    without a positive duration are filtered out, and the rest are deduplicated.
    """
    helpdesk = open_helpdesk(spark, source)
    timers = (
        helpdesk[TIME_ENTRIES]
        .where(col("user_id").isNotNull() & (col("seconds") > 0))
        .select(
            "id",
            "ticket_id",
            "user_id",
            "seconds",
            to_seconds("started_at").alias("start"),
        )
    )
    hot_users = find_hot_keys(timers, "user_id", col("start"))
    timers = materialize(timers.distinct())
    first_solves = (
        get_status_writes(helpdesk[HISTORY], "solved")
        .groupBy("ticket_id")
        .agg(F.min(to_seconds("at")).alias("solved"))
    )
    handling_time = _allocate_handling_time(
        _get_timer_transitions(timers, hot_users), first_solves, hot_users
    )
    logged_totals = timers.groupBy("ticket_id").agg(
        count("*").alias("entry_count"),
        count_distinct("user_id").alias("user_count"),
        F.sum("seconds").alias("logged_seconds"),
    )
    return logged_totals.join(handling_time, "ticket_id")


def _get_timer_transitions(timers: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Return the times at which a user starts work on a ticket (`switch` 1) or stops their last timer on it (-1)."""
    keys = ["user_id", "ticket_id"]
    running = col("running")
    deltas = compute_concurrency_deltas(
        timers.withColumn("end", col("start") + col("seconds")), keys
    )
    switch = (running > 0).cast("int") - (running > col("change")).cast("int")
    running_counts = Timeline.of(deltas, keys, ["at"], hot_users, col("at")).scan(
        running=running_sum(col("change"))
    )
    return materialize(
        running_counts.rows()
        .where(switch != 0)
        .select(*keys, "at", switch.alias("switch"))
    )


def _allocate_handling_time(
    transitions: DataFrame, first_solves: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Sum meter differences per ticket. For after-solve time, earlier transitions are clamped to the solve time."""
    clamped_transitions = skew_join(transitions, first_solves, "ticket_id").select(
        "user_id",
        "ticket_id",
        greatest("at", "solved").alias("at"),
        col("switch").alias("late_switch"),
    )
    events = (
        combine(transitions, clamped_transitions)
        .groupBy("user_id", "ticket_id", "at")
        .agg(
            *(
                coalesce_zero(F.sum(name)).alias(name)
                for name in ("switch", "late_switch")
            )
        )
    )
    increment = try_divide(
        (col("at") - col("before.at")).cast("decimal(15)"), "before.tickets"
    ).cast(_ACCUMULATOR_TYPE)
    switch_by_metric = {
        "handling_seconds": col("switch"),
        "after_solve_seconds": col("late_switch"),
    }
    meter = col("meter")
    return (
        Timeline.of(events, ["user_id"], ["at"], hot_users, col("at"))
        .scan(tickets=running_sum(col("switch")))
        .scan(before=previous(struct("at", "tickets")))
        .scan(meter=running_sum(increment))
        .rows()
        .groupBy("ticket_id")
        .agg(
            *(
                coalesce_zero(F.sum(when(switch < 0, meter).when(switch > 0, -meter)))
                .cast("double")
                .alias(name)
                for name, switch in switch_by_metric.items()
            )
        )
    )
