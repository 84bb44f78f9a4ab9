"""Detect update storms: bursts of writes to one ticket, such as two automations reverting each other's changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    posexplode_outer,
    when,
)

from deskmeter.functions.times import MINUTE, to_utc_date, add_seconds, to_seconds
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.temporal import with_span_start
from deskmeter.plans.events import CHANGE_COLUMNS
from deskmeter.sources.schemas import HISTORY
from deskmeter.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from deskmeter.streaming.touched import AffectedTickets
from deskmeter.workspace import materialize

_MAX_GAP_SECONDS = 10 * MINUTE
_MIN_CHANGES = 10
_TICKET_DAY_KEY = ["ticket_id", "day"]


def stream_update_storms(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of bursts of ten or more changes to a ticket, with gaps of at most ten minutes.

    Bursts are stored as fragments of at most one day. Each micro-batch rereads only the changes of the affected days
    and re-sessionizes the fragments of the affected tickets, so a long-running burst costs only one row per day.
    """
    job = StreamJob(spark, source, "update_storms", store, pace)
    change_log = job.daily_log("changes", "updated")
    fragments_table = job.ticket_table("fragments", _TICKET_DAY_KEY)
    storms_table = job.table("storms", ["ticket_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_changes_df = change_log.add_unseen(batch_df, batch_id)
        fragments_table.merge(
            _build_burst_fragments(
                materialize(change_log.matching(new_changes_df, _TICKET_DAY_KEY, "day"))
            )
        )
        storms_table.merge(
            _detect_storms(
                materialize(AffectedTickets.of(new_changes_df).rows_in(fragments_table))
            )
        )

    return job.run(
        job.read(HISTORY).select(*CHANGE_COLUMNS, to_utc_date("updated").alias("day")),
        process_batch,
        storms_table,
    )


def _sessionize(df: DataFrame, start_column: str, end_column: str) -> DataFrame:
    return with_span_start(
        df,
        start_column,
        end_column,
        find_hot_keys(df, "ticket_id", to_seconds(start_column)),
        _MAX_GAP_SECONDS,
    )


def _build_burst_fragments(changes_df: DataFrame) -> DataFrame:
    """Group changes into per-day burst fragments, dropping small ones too far from midnight to span multiple days."""
    day = col("day")
    may_span_days = (to_utc_date(add_seconds("start", -_MAX_GAP_SECONDS)) < day) | (
        to_utc_date(add_seconds("end", _MAX_GAP_SECONDS)) > day
    )
    return (
        _sessionize(changes_df, "updated", "updated")
        .groupBy(*_TICKET_DAY_KEY, "span_start")
        .agg(
            F.min("updated").alias("start"),
            F.max("updated").alias("end"),
            count("*").alias("changes"),
            collect_set("user_id").alias("users"),
        )
        .where((col("changes") >= _MIN_CHANGES) | may_span_days)
        .drop("span_start")
    )


def _detect_storms(fragments_df: DataFrame) -> DataFrame:
    return (
        _sessionize(fragments_df, "start", "end")
        .select("*", posexplode_outer("users").alias("nth", "user_id"))
        .groupBy("ticket_id", col("span_start").alias("burst_start"))
        .agg(
            F.max("end").alias("burst_end"),
            F.sum(when(col("nth") > 0, 0).otherwise(col("changes"))).alias(
                "change_count"
            ),
            count_distinct("user_id").alias("user_count"),
        )
        .where(col("change_count") >= _MIN_CHANGES)
    )
