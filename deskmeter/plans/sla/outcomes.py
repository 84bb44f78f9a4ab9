"""SLA clock outcomes and the reports derived from them."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    try_divide,
    unix_date,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    MINUTE,
    WEEK,
    to_utc_date,
    timestamp_literal,
    seconds_between,
    truncate,
    elapsed_units,
)
from deskmeter.functions.values import coalesce_none_label
from deskmeter.operators.joins import salted_join
from deskmeter.operators.ranking import top_n_per_key
from deskmeter.operators.temporal import next_event_join, overlap_join, build_versions
from deskmeter.operators.timeline import materialize_if_skewed
from deskmeter.plans.events import (
    CHANGE_COLUMNS,
    get_field_writes,
    last_write,
    get_staff_replies,
    get_status_writes,
)
from deskmeter.plans.sla.breaches import compute_breach_times
from deskmeter.plans.sla.clocks import CLOCK_KEY, get_clock_starts, with_targets
from deskmeter.sources.helpdesk import Helpdesk, Source, is_folder, open_helpdesk
from deskmeter.sources.schemas import COMMENTS, HISTORY, SLA_EVENTS
from deskmeter.vocabulary import FINISHED_STATUSES, PERIODIC_UPDATE, REPLY_METRICS
from deskmeter.workspace import materialize_as_table

OUTCOMES = ("achieved", "breached", "active")


def sla_outcomes(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Classify each clock as 'achieved', 'breached' or 'active'. Periodic update clocks are excluded."""
    return compute_outcomes(open_helpdesk(spark, source), run_dates.as_of(as_of)).drop(
        "schedule_id", "target"
    )


def sla_attainment_weekly(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return weekly and rolling four-week attainment, achieved / (achieved + breached), per policy and metric."""
    weekly_counts = (
        compute_outcomes(open_helpdesk(spark, source), run_dates.as_of(as_of))
        .groupBy(
            "sla_policy_id",
            "metric",
            to_utc_date(truncate("sla_start_time", WEEK)).alias("week_start"),
        )
        .agg(
            *(
                count_if(col("outcome") == outcome).alias(f"{outcome}_count")
                for outcome in OUTCOMES
            )
        )
    )
    four_week_window = (
        Window.partitionBy("sla_policy_id", "metric")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-21, 0)
    )
    achieved = col("achieved_count")
    decided = col("achieved_count") + col("breached_count")
    return weekly_counts.withColumns(
        {
            "attainment": try_divide(achieved, decided),
            "attainment_4w": try_divide(
                F.sum(achieved).over(four_week_window),
                F.sum(decided).over(four_week_window),
            ),
        }
    )


def sla_at_risk_queue(
    spark: SparkSession, source: Source, as_of: datetime | None = None, length: int = 20
) -> DataFrame:
    """Return the `length` active clocks closest to breaching in each group."""
    as_of = run_dates.as_of(as_of)
    desk = open_helpdesk(spark, source)
    active_clocks = (
        compute_outcomes(desk, as_of)
        .where(col("outcome") == "active")
        .select(*CLOCK_KEY, "breach_time")
    )
    latest_groups = (
        desk[HISTORY]
        .where(col("field_name") == "group_id")
        .groupBy("ticket_id")
        .agg(last_write("group_id")["value"].alias("group_id"))
    )
    joined = salted_join(
        active_clocks,
        latest_groups,
        ["ticket_id"],
        desk.busy_tickets(SLA_EVENTS),
        "left",
    )
    labelled = joined.withColumn("group_id", coalesce_none_label("group_id"))
    return top_n_per_key(
        labelled, ["group_id"], ["breach_time", *CLOCK_KEY], length, "queue_position"
    ).select(
        "group_id",
        "queue_position",
        *CLOCK_KEY,
        "breach_time",
        elapsed_units(timestamp_literal(as_of), "breach_time", MINUTE).alias(
            "minutes_left"
        ),
    )


def sla_breach_attribution(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Attribute the time from each breached clock's start to its breach to the groups assigned to the ticket."""
    desk = open_helpdesk(spark, source)
    if is_folder(source):
        desk = _partition_history_by_field(desk, "status", "priority", "group_id")
    breach_columns = [*CLOCK_KEY, "sla_start_time", "breach_time"]
    breached = (
        compute_outcomes(desk, run_dates.as_of(as_of))
        .where(col("outcome") == "breached")
        .select(*breach_columns)
    )
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS)
    group_versions = build_versions(
        get_field_writes(desk[HISTORY], "group_id"), ["ticket_id"], "group_id", hot_keys
    )
    # Spark would infer this filter for only one consumer of the versions, which would prevent shuffle reuse.
    group_versions = materialize_if_skewed(
        group_versions.where(col("ticket_id").isNotNull()), hot_keys
    )
    return (
        overlap_join(
            materialize_if_skewed(breached, hot_keys),
            "sla_start_time",
            "breach_time",
            group_versions,
            hot_keys,
        )
        .groupBy(*breach_columns, coalesce_none_label("group_id").alias("group_id"))
        .agg(
            F.sum(seconds_between("overlap_start", "overlap_end")).alias(
                "held_seconds"
            ),
            bool_or(col("overlap_end") == col("breach_time")).alias("held_last"),
        )
        .withColumn(
            "held_share",
            col("held_seconds") / seconds_between("sla_start_time", "breach_time"),
        )
        .select(*CLOCK_KEY, "group_id", "held_seconds", "held_share", "held_last")
    )


def compute_outcomes(
    desk: Helpdesk, as_of: datetime, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Return the `compute_breach_times` rows with `fulfilled_at`, `outcome` and `minutes_late` added."""
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS, COMMENTS)
    clocks = materialize_if_skewed(
        compute_breach_times(desk, as_of, metrics).where(
            col("metric") != PERIODIC_UPDATE
        ),
        hot_keys,
    )
    return with_fulfilment(desk, clocks, "sla_start_time").withColumns(
        _outcome_columns(as_of)
    )


def with_fulfilment(
    desk: Helpdesk,
    clocks: DataFrame,
    start_col: str,
    metrics: Sequence[str] | None = None,
) -> DataFrame:
    """Drop periodic update clocks and add `fulfilled_at` to the rest.

    Reply clocks are fulfilled by the next staff reply, and all others by the next solve or close. If the clocks'
    `metrics` are given, only the events that can fulfil them are read.
    """
    clocks = clocks.where(col("metric") != PERIODIC_UPDATE)
    clocks = clocks.withColumn("by_reply", col("metric").isin(*REPLY_METRICS))
    replies = get_staff_replies(desk, desk[COMMENTS]).select(
        "ticket_id", "at", lit(True).alias("by_reply")
    )
    solves = get_status_writes(desk[HISTORY], *FINISHED_STATUSES).select(
        "ticket_id", "at", lit(False).alias("by_reply")
    )
    join_keys = ["ticket_id", "by_reply"]
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS, COMMENTS)
    events = replies.union(solves)
    if metrics is not None:
        events = events.where(
            col("by_reply").isin([metric in REPLY_METRICS for metric in metrics])
        )
    return next_event_join(
        clocks, col(start_col), events, join_keys, hot_keys, "fulfilled_at"
    ).drop("by_reply")


def get_clocks_with_fulfilment(
    desk: Helpdesk, metrics: Sequence[str] | None = None, fields: Sequence[str] = ()
) -> DataFrame:
    """Return all clocks that have a target and can be fulfilled, with their `priority` and `fulfilled_at`.

    Clocks without a schedule are included. `metrics` filters the clocks by metric, and `fields` adds the value of each
    listed ticket field as of the clock's start.
    """
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS, COMMENTS)
    clocks = with_targets(desk, get_clock_starts(desk, metrics, fields))
    return with_fulfilment(
        desk, materialize_if_skewed(clocks, hot_keys), "sla_applied_at", metrics
    )


def _partition_history_by_field(desk: Helpdesk, *fields: str) -> Helpdesk:
    """Materialize the history of `fields` in one scan, partitioned by field so later steps can prune partitions."""
    writes = (
        desk[HISTORY].where(col("field_name").isin(*fields)).select(*CHANGE_COLUMNS)
    )
    return desk.with_tables(
        {HISTORY: materialize_as_table(writes, folders="field_name")}
    )


def _outcome_columns(as_of: datetime) -> dict[str, Column]:
    end_time = coalesce("fulfilled_at", timestamp_literal(as_of))
    is_late = end_time > col("breach_time")
    return {
        "outcome": when(is_late, "breached")
        .when(col("fulfilled_at").isNull(), "active")
        .otherwise("achieved"),
        "minutes_late": when(is_late, elapsed_units("breach_time", end_time, MINUTE)),
    }
