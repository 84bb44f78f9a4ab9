"""Streaming jobs over the field history: ingestion, current ticket state and hourly status counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from deskmeter.functions.times import DAY, HOUR, seconds_between, truncate
from deskmeter.plans.events import CHANGE_COLUMNS, last_write
from deskmeter.sources.schemas import HISTORY
from deskmeter.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from deskmeter.vocabulary import STATE_FIELDS, STATUSES


def stream_history_ingest(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest the field history, deduplicating changes regardless of how late they arrive."""
    job = StreamJob(spark, source, "history_ingest", store, pace)
    change_log = job.daily_log("changes", "updated")
    return job.run(
        job.read(HISTORY).select(*CHANGE_COLUMNS), change_log.add_unseen, change_log
    )


def stream_ticket_state(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each ticket's current status, priority, group and assignee. Older rows never overwrite newer ones."""
    job = StreamJob(spark, source, "ticket_state", store, pace)
    state_table = job.table("state", ["ticket_id"])
    latest_values = [last_write(field)["value"].alias(field) for field in STATE_FIELDS]
    state_df = (
        job.read(HISTORY)
        .groupBy("ticket_id")
        .agg(*latest_values, F.max("updated").alias("last_updated"))
    )
    return job.run(
        state_df, lambda batch_df, _: state_table.merge(batch_df), state_table, "update"
    )


def stream_hourly_status_counts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly counts of status writes. Rows synced more than a day late are routed to the `too_late` log."""
    job = StreamJob(spark, source, "hourly_status_counts", store, pace)
    write_log = job.daily_log("writes", "updated")
    late_log = job.daily_log("too_late", "updated")
    counts_table = job.table("counts", ["hour_start", "status"])
    is_late = seconds_between("updated", "synced_at") > DAY

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        late_log.add(batch_df.where(is_late), batch_id)
        on_time_df = batch_df.where(~is_late).select(
            truncate("updated", HOUR).alias("hour_start"),
            col("value").alias("status"),
            "ticket_id",
            "updated",
        )
        counts_table.merge(
            write_log.matching(
                write_log.add_unseen(on_time_df, batch_id),
                counts_table.key,
                "hour_start",
            )
            .groupBy(*counts_table.key)
            .agg(
                count("*").alias("write_count"),
                count_distinct("ticket_id").alias("ticket_count"),
            )
        )

    statuses_df = job.read(HISTORY).where(
        (col("field_name") == "status") & col("value").isin(*STATUSES)
    )
    return job.run(statuses_df, process_batch, counts_table)
