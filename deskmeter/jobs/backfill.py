"""Backfill of monthly snapshots of cumulative wait times for unsolved tickets."""

from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, explode, expr, least, sequence

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    timestamp_literal,
    month_start,
    add_seconds,
    seconds_between,
)
from deskmeter.functions.values import coalesce_zero, wait_time_for_status
from deskmeter.operators.timeline import following, running_sum
from deskmeter.plans.events import build_field_timeline, get_field_writes
from deskmeter.sources.catalog import DEFAULT_SCHEMA
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.sources.stored import PartitionedTable
from deskmeter.vocabulary import UNSOLVED_STATUSES, WAIT_STATUSES
from deskmeter.workspace import materialize, new_checkpoint_path


def wait_times_backfill(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    first: date | None = None,
    last: date | None = None,
    snapshots_per_commit: int = 6,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Write a snapshot for the first day of each month from `first` to `last`, and return all stored snapshots.

    Each snapshot is a separate partition, and only partitions in the range are overwritten. If the previous run over
    the same range was interrupted, this run resumes with its pending snapshots. `first` defaults to the start of the
    history. The view `schema.wait_snapshots` exposes the current partitions.
    """
    helpdesk = open_helpdesk(spark, source)
    table = wait_snapshots(spark, store or new_checkpoint_path(spark, "backfill"))
    last = last or run_dates.as_of().date()
    requested_range = f"{first}..{last}"
    first = (
        first
        or get_field_writes(helpdesk[HISTORY], "status")
        .agg(F.min("at").cast("date"))
        .first()[0]
        or last
    )
    resumed_dates = (
        table.marks["unfinished"]
        if table.marks.get("request") == requested_range
        else []
    )
    pending_dates = resumed_dates or [
        day.isoformat() for day in _list_month_starts(first, last)
    ]

    def snapshot_date_in(dates: Sequence[str]) -> Column:
        return col("snapshot_date").isin([date.fromisoformat(day) for day in dates])

    snapshots = materialize(
        _compute_snapshots(helpdesk, last).where(snapshot_date_in(pending_dates))
    )
    for batch in list(batched(pending_dates, snapshots_per_commit)) or [()]:
        pending_dates = pending_dates[len(batch) :]
        partitions = [f"snapshot={day}" for day in batch]
        table.replace(
            snapshots.where(snapshot_date_in(batch)),
            partitions,
            request=requested_range,
            unfinished=pending_dates,
        )
    table.publish(schema, "wait_snapshots")
    return table.read()


def wait_snapshots(spark: SparkSession, store: str) -> PartitionedTable:
    """Return the snapshot table, partitioned by `snapshot=<date>`."""
    return PartitionedTable(
        spark, f"{store}/wait_snapshots", {"snapshot": col("snapshot_date")}
    )


def _list_month_starts(start_date: date, end_date: date) -> list[date]:
    months = (
        date(year, month, 1)
        for year in range(start_date.year, end_date.year + 1)
        for month in range(1, 13)
    )
    return [day for day in months if start_date <= day <= end_date]


def _compute_snapshots(helpdesk: Helpdesk, end_date: date) -> DataFrame:
    """Compute all snapshots up to `end_date` in a single pass.

    Each snapshot takes the running totals of the status interval that covers its date, minus the time remaining in
    that interval.
    """
    status = col("status")
    entered_at = col("at")
    cutoff = datetime.combine(end_date, time())
    duration = coalesce_zero(seconds_between(entered_at, "left_at"))
    first_snapshot = add_months(month_start(add_seconds(entered_at, -1)), 1)
    last_snapshot = month_start(
        least(add_seconds("left_at", -1), timestamp_literal(cutoff))
    )
    remaining_seconds = duration - seconds_between(
        entered_at, col("snapshot_date").cast("timestamp_ntz")
    )
    return (
        build_field_timeline(helpdesk, "status", cutoff)
        .scan(left_at=following(entered_at))
        .scan(
            **{
                wait_type: running_sum(
                    wait_time_for_status(wait_type, status, duration)
                )
                for wait_type in WAIT_STATUSES
            }
        )
        .rows()
        .where(status.isin(*UNSOLVED_STATUSES) & (first_snapshot <= last_snapshot))
        .withColumn(
            "snapshot_date",
            explode(sequence(first_snapshot, last_snapshot, expr("INTERVAL 1 MONTH"))),
        )
        .select(
            "snapshot_date",
            "ticket_id",
            "status",
            *(
                (
                    col(wait_type)
                    - wait_time_for_status(wait_type, status, remaining_seconds)
                ).alias(f"{wait_type}_seconds")
                for wait_type in WAIT_STATUSES
            ),
        )
    )
