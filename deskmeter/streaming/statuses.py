"""Streaming jobs that depend on the order of a ticket's statuses: cumulative wait times and reopen alerts.

Status writes are summarized per ticket and day. A late row causes only its own day to be reread; the ticket's result
is then rebuilt from its daily summaries. A burst of writes within one day is split across tasks to mitigate skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    flatten,
    get,
    greatest,
    lag,
    lead,
    size,
    sort_array,
    struct,
    when,
)

from deskmeter.functions.times import to_utc_date, seconds_between, to_seconds
from deskmeter.functions.values import coalesce_zero, wait_time_for_status
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.temporal import change_entry
from deskmeter.operators.timeline import Timeline, following, previous, running_count
from deskmeter.plans.events import get_field_writes, is_reopen, wait_seconds_aggregates
from deskmeter.sources.schemas import HISTORY
from deskmeter.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from deskmeter.streaming.touched import AffectedTickets
from deskmeter.vocabulary import WAIT_STATUSES
from deskmeter.workspace import materialize


def stream_wait_times(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each ticket's current status and its cumulative wait times, in seconds, up to when it was set."""
    return _run_per_ticket_job(
        StreamJob(spark, source, "wait_times", store, pace), _compute_wait_totals
    )


def stream_reopen_alerts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain an alert for each ticket reopened at least twice. Late rows can update or retract an alert."""
    return _run_per_ticket_job(
        StreamJob(spark, source, "reopen_alerts", store, pace), _build_reopen_alerts
    )


def _run_per_ticket_job(
    job: StreamJob, aggregate_days: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    write_log = job.daily_log("writes", "at")
    days_table = job.ticket_table("days", ["ticket_id", "day"])
    result_table = job.table("tickets", ["ticket_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_writes_df = write_log.add_unseen(batch_df, batch_id)
        days_table.merge(
            _summarize_days(write_log.matching(new_writes_df, days_table.key, "day"))
        )
        affected_tickets = AffectedTickets.of(new_writes_df)
        result_table.merge(
            aggregate_days(affected_tickets.rows_in(days_table)),
            remove=affected_tickets.ids,
        )

    return job.run(
        get_field_writes(job.read(HISTORY), "status").withColumn(
            "day", to_utc_date("at")
        ),
        process_batch,
        result_table,
    )


def _summarize_days(writes_df: DataFrame) -> DataFrame:
    """Return the first and last status write per ticket and day, with the wait times and reopens between them."""
    status, at = col("status"), col("at")
    writes_df = materialize(writes_df)
    return (
        Timeline.of(
            writes_df,
            ["ticket_id", "day"],
            ["at", "status"],
            find_hot_keys(writes_df, "ticket_id", to_seconds(at)),
        )
        .scan(left_at=following(at), before=previous(change_entry(status)))
        .transform(
            lambda df: df.withColumn(
                "reopened_at", when(is_reopen(col("before.value"), status), at)
            )
        )
        .scan(reopen_number=running_count(col("reopened_at").isNotNull()))
        .rows()
        .groupBy("ticket_id", "day")
        .agg(
            F.min(struct(at, status)).alias("first"),
            F.max(struct(at, status)).alias("last"),
            *wait_seconds_aggregates(status, seconds_between(at, "left_at")),
            count("reopened_at").alias("reopens"),
            F.min("reopened_at").alias("first_reopen"),
            F.min(when(col("reopen_number") == 2, col("reopened_at"))).alias(
                "second_reopen"
            ),
            F.max("reopened_at").alias("last_reopen"),
        )
    )


def _compute_wait_totals(days: DataFrame) -> DataFrame:
    gap_seconds = seconds_between(
        "last.at", lead("first.at").over(Window.partitionBy("ticket_id").orderBy("day"))
    )
    totals = {
        f"{wait_type}_seconds": col(f"{wait_type}_seconds")
        + wait_time_for_status(wait_type, col("last.status"), col("overnight"))
        for wait_type in WAIT_STATUSES
    }
    return (
        days.withColumn("overnight", coalesce_zero(gap_seconds))
        .groupBy("ticket_id")
        .agg(
            F.max("last")["status"].alias("current_status"),
            F.max("last.at").alias("status_updated_at"),
            *(F.sum(total).alias(name) for name, total in totals.items()),
        )
    )


def _build_reopen_alerts(days: DataFrame) -> DataFrame:
    previous_status = lag("last.status").over(
        Window.partitionBy("ticket_id").orderBy("day")
    )
    earliest_reopens = array_compact(
        array("overnight_reopen", "first_reopen", "second_reopen")
    )
    return (
        days.withColumn(
            "overnight_reopen",
            when(is_reopen(previous_status, col("first.status")), col("first.at")),
        )
        .where(size(earliest_reopens) > 0)
        .groupBy("ticket_id")
        .agg(
            (F.sum("reopens") + count("overnight_reopen")).alias("reopens"),
            get(sort_array(flatten(collect_list(earliest_reopens))), 1).alias(
                "alert_at"
            ),
            F.max(greatest("overnight_reopen", "last_reopen")).alias(
                "last_reopened_at"
            ),
        )
        .where(col("reopens") >= 2)
    )
