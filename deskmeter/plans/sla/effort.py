"""Effort per SLA clock, computed from the ticket's time entries that overlap it."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import from_seconds, timestamp_literal, to_seconds
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.interval_join import intersect_intervals
from deskmeter.operators.timeline import Timeline, max_before
from deskmeter.plans.sla.clocks import CLOCK_KEY
from deskmeter.plans.sla.outcomes import compute_outcomes
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import TIME_ENTRIES
from deskmeter.vocabulary import END_OF_TIME
from deskmeter.workspace import materialize_as_table

_SUM_COLUMNS = (
    "entry_count",
    "user_count",
    "logged_seconds",
    "overdue_seconds",
    "worked_seconds",
)


def sla_clock_effort(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Aggregate time entries for each clock with an outcome, to show whether a breached clock was worked on or idle.

    A clock's interval runs from its start until it is fulfilled, or until `as_of`, including pauses and non-business
    hours. `logged_seconds` counts each overlapping entry in full, and `overdue_seconds` is the portion from the breach
    time onward. `worked_seconds` counts overlapping time once. Entries without a positive duration are filtered out,
    and the rest are deduplicated.
    """
    desk = open_helpdesk(spark, source)
    as_of = run_dates.as_of(as_of)
    clocks = materialize_as_table(
        compute_outcomes(desk, as_of).select(
            *CLOCK_KEY,
            "outcome",
            to_seconds("sla_start_time").alias("began"),
            to_seconds(coalesce("fulfilled_at", timestamp_literal(as_of))).alias(
                "ended"
            ),
            to_seconds("breach_time").alias("breached"),
        )
    )
    start = to_seconds("started_at")
    end = start + least("seconds", to_seconds(timestamp_literal(END_OF_TIME)) - start)
    entries = desk[TIME_ENTRIES].where(col("seconds") > 0)
    entries = entries.select(
        "ticket_id", "id", "user_id", start.alias("start"), end.alias("end")
    )
    start_times = entries.select("ticket_id", "start").union(
        clocks.select("ticket_id", "began")
    )
    hot_keys = find_hot_keys(start_times, "ticket_id", col("start"))

    # `reach` is the max end time of earlier entries. Clipping entries to it gives disjoint intervals that cover all
    # time worked.
    timeline = Timeline.of(
        entries, ["ticket_id"], ["start", "id"], hot_keys, col("start")
    )
    clock_intervals = clocks.drop("outcome")
    entries = timeline.distinct().scan(reach=max_before(col("end"))).rows()
    effort = (
        intersect_intervals(
            clock_intervals,
            entries,
            ["ticket_id"],
            ("began", "ended"),
            ("start", "end"),
            hot=hot_keys,
        )
        .groupBy(*CLOCK_KEY)
        .agg(
            count("*").alias("entry_count"),
            count_distinct("user_id").alias("user_count"),
            _sum_seconds_after("overlap_start").alias("logged_seconds"),
            _sum_seconds_after("breached").alias("overdue_seconds"),
            _sum_seconds_after("reach").alias("worked_seconds"),
            F.min("overlap_start").alias("first_work"),
        )
    )
    clock_duration = greatest(col("ended") - col("began"), lit(0))
    return clocks.join(effort, list(CLOCK_KEY), "left").select(
        *CLOCK_KEY,
        "outcome",
        *(coalesce_zero(name).alias(name) for name in _SUM_COLUMNS),
        (clock_duration - coalesce_zero("worked_seconds")).alias("idle_seconds"),
        from_seconds(col("first_work")).alias("first_work_at"),
    )


def _sum_seconds_after(cutoff_col: str) -> Column:
    return F.sum(
        greatest(col("overlap_end") - greatest("overlap_start", cutoff_col), lit(0))
    )
