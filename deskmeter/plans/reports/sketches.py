"""Approximate reports built on mergeable sketches, whose size is independent of the input row count."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
)

from deskmeter.functions.times import (
    to_utc_date,
    month_label,
    month_start,
    seconds_between,
)
from deskmeter.operators.joins import broadcast_if_small
from deskmeter.operators.ranking import explode_trailing_days
from deskmeter.operators.timeline import following
from deskmeter.plans.events import build_field_timeline
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import COMMENTS, HISTORY
from deskmeter.vocabulary import ALL_LABEL, UNSOLVED_STATUSES
from deskmeter.workspace import materialize

# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2_000

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14


def approx_status_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate duration percentiles, in seconds, of completed intervals per unsolved status, by month and overall."""
    status_intervals = (
        build_field_timeline(open_helpdesk(spark, source), "status")
        .scan(left_at=following(col("at")))
        .rows()
        .where(col("status").isin(*UNSOLVED_STATUSES) & (col("at") < col("left_at")))
        .select(
            "status",
            month_start("at").alias("month"),
            seconds_between("at", "left_at").alias("seconds"),
        )
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("seconds", list(quantiles.values()), _RANK_ACCURACY)
    return (
        status_intervals.groupingSets(
            [["status", "month"], ["status"]], "status", "month"
        )
        .agg(count("*").alias("stretch_count"), estimates.alias("estimates"))
        .select(
            "status",
            coalesce(month_label("month"), lit(ALL_LABEL)).alias("start_month"),
            "stretch_count",
            *(
                col("estimates")[index].alias(name)
                for index, name in enumerate(quantiles)
            ),
        )
    )


def approx_active_tickets(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct tickets and users with an edit or comment, per day and over a trailing 28-day window."""
    desk = open_helpdesk(spark, source)
    id_columns = {"tickets": "ticket_id", "users": "user_id"}
    edits = desk[HISTORY].select(
        to_utc_date("updated").alias("activity_date"), *id_columns.values()
    )
    daily_sketches = (
        edits.union(desk[COMMENTS].select(to_utc_date("created"), *id_columns.values()))
        .groupBy("activity_date")
        .agg(
            *(
                hll_sketch_agg(column, _HLL_PRECISION_BITS).alias(name)
                for name, column in id_columns.items()
            )
        )
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(col("days_ago") < days, col(name)))
        ).alias(f"{name}_{days}d")
        for days in (1, 28)
        for name in id_columns
    ]
    return (
        explode_trailing_days(daily_sketches, "activity_date", 28)
        .groupBy("activity_date")
        .agg(F.min("days_ago").alias("idle_days"), *estimates)
        .where(col("idle_days") == 0)
        .drop("idle_days")
    )


def approx_busiest_keys(
    spark: SparkSession, source: Source, share: float = 0.001
) -> DataFrame:
    """Find the heavy hitters: tickets and users that account for at least `share` of the history rows.

    A frequent-items sketch yields at most 2 / `share` candidates per key type, with no false negatives. Only the
    candidates are then counted, so the long tail of keys is never shuffled.
    """
    history = open_helpdesk(spark, source)[HISTORY]
    key_columns = {"ticket": "ticket_id", "user": "user_id"}
    sketches = materialize(history.freqItems(list(key_columns.values()), share / 2))

    def count_candidates(kind: str, column: str) -> DataFrame:
        candidates = sketches.select(explode(f"{column}_freqItems").alias(column))
        return (
            history.join(
                broadcast_if_small(candidates, math.ceil(2 / share)),
                column,
                "left_semi",
            )
            .groupBy(lit(kind).alias("key_kind"), col(column).alias("key_id"))
            .agg(count("*").alias("estimated_rows"))
        )

    return (
        reduce(
            DataFrame.union,
            (count_candidates(kind, column) for kind, column in key_columns.items()),
        )
        .withColumn("total_rows", lit(history.count()).cast("long"))
        .where(col("estimated_rows") / col("total_rows") >= share)
    )
