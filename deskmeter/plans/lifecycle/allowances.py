"""Detect when each group's backlog reached its weekly growth limit and when it recovered."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lead,
    lit,
    sequence,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    WEEK,
    to_utc_date,
    from_seconds,
    timestamp_literal,
    add_seconds,
    to_seconds,
)
from deskmeter.functions.values import coalesce_none_label, coalesce_zero
from deskmeter.operators.burn_down import burn_down
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.temporal import (
    compute_concurrency_deltas,
    build_state_intervals,
)
from deskmeter.plans.events import get_field_changes
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.vocabulary import UNSOLVED_STATUSES
from deskmeter.workspace import materialize_as_table


def backlog_burn_down(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    allowance_percent: int = 10,
) -> DataFrame:
    """Return, per group and week, when backlog growth exhausted its allowance and when the backlog recovered.

    The allowance is `allowance_percent` of the week's opening backlog, rounded up and at least 1. A breach is cleared
    once the backlog is at or below that opening level, which may be in a later week. Changes within the same second
    are netted. Weeks in which a group has no unsolved tickets are omitted.
    """
    as_of = run_dates.as_of(as_of)
    deltas = materialize_as_table(
        _compute_backlog_deltas(open_helpdesk(spark, source), as_of)
    )
    hot_groups = find_hot_keys(deltas, "group_id", col("at"))
    allowance = greatest(ceil(col("opening_backlog") * allowance_percent / 100), lit(1))
    weekly_backlog = _compute_weekly_backlog(
        deltas, floor(to_seconds(timestamp_literal(as_of)) / WEEK)
    )

    growth_budgets = weekly_backlog.withColumns(
        {"since": col("week") * WEEK + 1, "budget": allowance}
    )
    breaches = burn_down(
        deltas, ["group_id"], "at", growth_budgets, "change", hot=hot_groups
    )
    crossed_at = when(
        col("exhausted_at") < (col("week") + 1) * WEEK, col("exhausted_at")
    )
    recovery_budgets = breaches.withColumns(
        {
            "crossed": crossed_at,
            "since": crossed_at + 1,
            "budget": allowance + col("overdrawn"),
        }
    )
    negated_deltas = deltas.withColumn("amount", -col("change"))
    return burn_down(
        negated_deltas,
        ["group_id"],
        "at",
        materialize_as_table(recovery_budgets),
        hot=hot_groups,
    ).select(
        "group_id",
        to_utc_date(from_seconds(col("week") * WEEK)).alias("week_start"),
        "opening_backlog",
        "peak_backlog",
        (col("opening_backlog") + allowance).alias("backlog_limit"),
        from_seconds(col("crossed")).alias("crossed_at"),
        from_seconds(col("exhausted_at")).alias("cleared_at"),
    )


def _compute_backlog_deltas(desk: Helpdesk, as_of: datetime) -> DataFrame:
    """Return the net `change` in unsolved tickets per group, for each second (`at`) with a change up to `as_of`."""
    changes = get_field_changes(desk.history_until(as_of), "status", "group_id")
    unsolved_intervals = (
        build_state_intervals(
            changes,
            desk.busy_tickets(HISTORY),
            add_seconds(timestamp_literal(as_of), 1),
        )
        .where(col("status.value").isin(*UNSOLVED_STATUSES))
        .withColumns({bound: to_seconds(bound) for bound in ("start", "end")})
        .withColumn("group_id", coalesce_none_label("group_id.value"))
    )
    return compute_concurrency_deltas(unsolved_intervals, ["group_id"]).where(
        col("at") <= to_seconds(timestamp_literal(as_of))
    )


def _compute_weekly_backlog(deltas: DataFrame, last_week: Column) -> DataFrame:
    """Compute each week's opening and peak backlog from the net change and maximum running total of weeks with changes.

    Window partitions are bounded: the first has at most one row per second of a week, the second one row per week.
    """
    week = col("week")
    is_changed = col("week") == col("changed_week")
    group_window = Window.partitionBy("group_id").orderBy("changed_week")

    def backlog_after(cumulative_delta: Column) -> Column:
        return col("closing") + when(
            is_changed, cumulative_delta - col("total")
        ).otherwise(0)

    return (
        deltas.withColumn("changed_week", floor(col("at") / WEEK))
        .withColumn(
            "risen",
            F.sum("change").over(
                Window.partitionBy("group_id", "changed_week").orderBy("at")
            ),
        )
        .groupBy("group_id", "changed_week")
        .agg(
            F.sum("change").alias("total"),
            F.max("risen").alias("highest"),
            coalesce_zero(F.sum(when(col("at") % WEEK == 0, col("change")))).alias(
                "at_once"
            ),
        )
        .withColumns(
            {
                "closing": F.sum("total").over(group_window),
                "until": lead("changed_week").over(group_window) - 1,
            }
        )
        .withColumn(
            "week", explode(sequence("changed_week", coalesce("until", last_week)))
        )
        .select(
            "group_id",
            week,
            backlog_after(col("at_once")).alias("opening_backlog"),
            backlog_after(greatest("at_once", "highest")).alias("peak_backlog"),
        )
        .where(col("peak_backlog") > 0)
    )
