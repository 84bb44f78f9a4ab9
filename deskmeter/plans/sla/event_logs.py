"""Deadlines for a generic event log, computed with the same steps as SLA clocks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from deskmeter.functions.times import HOUR, week_start, to_seconds
from deskmeter.functions.values import all_not_null
from deskmeter.operators.burn_down import with_due_time
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.sessions import build_pause_sessions
from deskmeter.operators.temporal import join_latest_before
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import EVENT_LOG


def event_log_deadlines(
    spark: SparkSession, source: Source, default_hours: int = 24
) -> DataFrame:
    """Compute a deadline for each signup in the `events` table, partitioned by user and week.

    The latest prior purchase with a value from 1 to 1000 sets the target hours. Consecutive errors form a pause.
    """
    events = open_helpdesk(spark, source)[EVENT_LOG].withColumn(
        "week_start", week_start("ts")
    )
    event_type = col("event_type")
    value = col("value")
    return compute_deadlines(
        events,
        keys=["user_id", "week_start"],
        at="ts",
        starts=event_type == "signup",
        sets_hours=when(
            (event_type == "purchase") & value.between(1, 1000),
            F.round(value).cast("long"),
        ),
        paused=event_type == "error",
        default_hours=default_hours,
        ties=["event_type"],
    )


def compute_deadlines(
    events: DataFrame,
    keys: Sequence[str],
    at: str,
    starts: Column,
    sets_hours: Column,
    paused: Column,
    default_hours: int,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Return one deadline per key and distinct timestamp (`started_at`) of the events that match `starts`.

    `basis_at` is the latest timestamp strictly before the start with a non-null `sets_hours`. `target_hours` is the
    maximum `sets_hours` at that timestamp, or `default_hours` if there is none. `due_at` is when the target has elapsed,
    excluding the pauses that `build_pause_sessions` derives from `paused` and `ties`. Rows with a null key or timestamp
    are ignored, and duplicate rows do not affect the result.
    """
    events = events.where(all_not_null(*keys, at))
    hot_keys = find_hot_keys(events, keys, to_seconds(at))
    start_events = events.where(starts).select(*keys, col(at).alias("started_at"))
    targets = events.select(
        *keys, col(at).alias("basis_at"), sets_hours.alias("target_hours")
    ).dropna()
    clocks = join_latest_before(
        start_events, targets, keys, "started_at", "basis_at", hot=hot_keys
    )
    clocks = clocks.fillna(default_hours, "target_hours")
    pauses = build_pause_sessions(events, keys, at, paused, ties=ties, hot=hot_keys)
    return with_due_time(
        clocks, pauses, keys, "started_at", col("target_hours") * HOUR, hot_keys
    )
