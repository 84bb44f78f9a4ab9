"""How resolution and waiting times are distributed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    grouping_id,
    lit,
    product,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    HOUR,
    timestamp_literal,
    month_label,
    month_start,
    elapsed_units,
)
from deskmeter.functions.values import coalesce_none_label
from deskmeter.operators.ranking import exact_percentiles, top_n_per_key
from deskmeter.plans.events import solve_times, select_tickets
from deskmeter.plans.metrics.durations import business_column, with_durations
from deskmeter.plans.metrics.waits import wait_times
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.vocabulary import ALL_LABEL, ScheduleMode
from deskmeter.workspace import materialize

# Indexed by Spark's grouping id over (month, channel).
_GRAINS = ["month_channel", "month", "channel", "total"]


def resolution_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Exact percentiles of full resolution business minutes by month and channel, with subtotals and a total."""
    desk = open_helpdesk(spark, source)
    solved = _tickets_by_channel(desk).join(
        solve_times(desk[HISTORY]).drop("first_solved_at"), "ticket_id"
    )
    counts = (
        with_durations(desk, solved, ScheduleMode.MULTIPLE, "full_resolution_time")
        .withColumnRenamed(business_column("full_resolution_time"), "value")
        .where(col("value").isNotNull())
        .groupBy(month_start("created_at").alias("month"), "channel", "value")
        .count()
    )
    grains = [
        ["month", "channel", "value"],
        ["month", "value"],
        ["channel", "value"],
        ["value"],
    ]
    histogram = (
        counts.groupingSets(grains, "value", "month", "channel")
        .agg(F.sum("count").alias("count"), lit(_GRAINS)[grouping_id()].alias("grain"))
        .withColumn("created_month", month_label("month"))
        .fillna(ALL_LABEL, ["created_month", "channel"])
    )
    percentiles = exact_percentiles(
        histogram,
        ["grain", "created_month", "channel"],
        {"p50": 50, "p90": 90, "p99": 99},
    )
    return percentiles.withColumnsRenamed(
        {"size": "ticket_count", "mean": "mean_minutes"}
    )


def resolution_survival(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """The Kaplan-Meier share of tickets still unsolved after each hour, per channel; open tickets are censored."""
    as_of = run_dates.as_of(as_of)
    desk = open_helpdesk(spark, source)
    age = greatest(
        elapsed_units(
            "created_at", coalesce("first_solved_at", timestamp_literal(as_of)), HOUR
        ),
        lit(0),
    )
    hourly = (
        _tickets_by_channel(desk)
        .join(solve_times(desk[HISTORY]), "ticket_id", "left")
        .groupBy("channel", age.alias("age_hours"))
        .agg(
            F.count("*").alias("ended"),
            F.count("first_solved_at").alias("solved_count"),
        )
    )
    channel = Window.partitionBy("channel")
    return hourly.withColumn(
        "at_risk", F.sum("ended").over(channel.orderBy(desc("age_hours")))
    ).select(
        "channel",
        "age_hours",
        "at_risk",
        "solved_count",
        (col("ended") - col("solved_count")).alias("censored_count"),
        product(1 - col("solved_count") / col("at_risk"))
        .over(channel.orderBy("age_hours"))
        .alias("survival"),
    )


def slowest_tickets(
    spark: SparkSession, source: Source, as_of: datetime | None = None, count: int = 10
) -> DataFrame:
    """The `count` tickets of each month and channel with the longest requester wait, and their share of all of it."""
    desk = open_helpdesk(spark, source)
    group = ["month_start", "channel"]
    waits = materialize(
        wait_times(desk, ScheduleMode.MULTIPLE, run_dates.as_of(as_of))
        .withColumnRenamed(business_column("requester_wait_time"), "wait_minutes")
        .where(col("wait_minutes") > 0)
        .join(_tickets_by_channel(desk), "ticket_id")
        .select(
            month_start("created_at").alias("month_start"),
            "channel",
            "ticket_id",
            "wait_minutes",
        )
    )
    return (
        top_n_per_key(
            waits, group, [desc("wait_minutes"), "ticket_id"], count, "wait_rank"
        )
        .join(waits.groupBy(*group).agg(F.sum("wait_minutes").alias("total")), group)
        .withColumn("wait_share", col("wait_minutes") / col("total"))
        .select(*group, "wait_rank", "ticket_id", "wait_minutes", "wait_share")
    )


def _tickets_by_channel(desk: Helpdesk) -> DataFrame:
    return select_tickets(
        desk, "created_at", coalesce_none_label("channel").alias("channel")
    )
