"""Snapshots of the live views before and after an incremental sync."""

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from deskmeter.dates import run_dates
from deskmeter.functions.values import coalesce_zero
from deskmeter.plans.metrics.durations import (
    DURATION_EVENTS,
    business_column,
    minute_columns,
)
from deskmeter.sources.catalog import quoted
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.ticket_store import TicketStore, choose_bucket_count
from deskmeter.views.live import define_views, pin_as_of
from deskmeter.vocabulary import ScheduleMode
from deskmeter.workspace import materialize_as_table


def live_metric_views(
    spark: SparkSession,
    source: str,
    schema: str = "helpdesk_live",
    source_schema: str | None = None,
    mode: ScheduleMode = ScheduleMode.MULTIPLE,
    first_sync: datetime | None = None,
    as_of: datetime | None = None,
    store: str | None = None,
) -> DataFrame:
    """Define the live metric views in `schema` once, and query them from another session before and after a sync.

    Rows in the source directory that were synced before `first_sync` are loaded into `source_schema` (a new schema by
    default) and queried as of that time. The remaining rows are then appended and the same views are queried as of
    `as_of`. The two snapshots show how late-arriving rows correct existing tickets, and how open waits and pauses keep
    accruing time without new rows.
    """
    first_sync = run_dates.get("first_sync", first_sync, as_of)
    as_of = run_dates.get("views_as_of", as_of)
    helpdesk = Helpdesk.from_files(spark, str(source))
    ticket_store = TicketStore(
        spark,
        source_schema or f"{schema}_source_{uuid.uuid4().hex[:12]}",
        store,
        choose_bucket_count(helpdesk),
    )
    ticket_store.load(helpdesk, until=first_sync)
    ticket_store.link_other_tables(source)
    define_views(spark, ticket_store.schema, schema, mode)

    reader_session = spark.newSession()
    reader_session.conf.set("spark.sql.shuffle.partitions", ticket_store.buckets)

    def take_snapshot(label: str, snapshot_time: datetime) -> DataFrame:
        pin_as_of(reader_session, snapshot_time)
        snapshot = materialize_as_table(_query_dashboard(reader_session, schema))
        return spark.read.parquet(*snapshot.inputFiles()).select(
            lit(label).alias("reading"), "*"
        )

    before_sync = take_snapshot("before", first_sync)
    ticket_store.load(helpdesk, since=first_sync)
    return before_sync.union(take_snapshot("after", as_of))


def _query_dashboard(spark: SparkSession, schema: str) -> DataFrame:
    deadlines = (
        spark.table(f"{quoted(schema)}.sla_response_time_targets")
        .groupBy("ticket_id")
        .agg(
            count("*").alias("deadline_count"),
            F.max("breach_time").alias("last_breach_time"),
        )
    )
    return (
        spark.table(f"{quoted(schema)}.ticket_metrics")
        .join(deadlines, "ticket_id", "left")
        .select(
            "ticket_id",
            "reopens",
            "replies",
            "solved_at",
            *map(business_column, DURATION_EVENTS),
            *minute_columns("requester_wait_time"),
            coalesce_zero("deadline_count").alias("deadline_count"),
            "last_breach_time",
        )
    )
