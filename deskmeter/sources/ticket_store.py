"""Catalog tables for the ticket data, with a storage layout optimized for the reports.

All five tables are bucketed and sorted by ticket ID, so joins, windows and aggregations on that key need no shuffle.
The history table is also partitioned by field and month, which allows static and dynamic partition pruning.

Each load writes its own partitions. They are registered in the catalog only after their files are complete, and are
visible without a refresh to sessions that have already read the table.
"""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, lit, pmod, url_encode, when
from pyspark.sql.types import StructType

from deskmeter.functions.times import timestamp_literal, month_start, to_seconds
from deskmeter.operators.hot_keys import HotKeys, get_shuffle_partitions
from deskmeter.sources.catalog import create_schema, literal, publish_folder, quoted
from deskmeter.sources.commits import Commit, CommitLog
from deskmeter.sources.helpdesk import (
    BUCKET_COMMENT,
    Helpdesk,
    Source,
    open_helpdesk,
    table_path,
)
from deskmeter.sources.schemas import EVENT_TIME_COLUMNS, HISTORY, SCHEMAS, TICKETS
from deskmeter.workspace import resolve_hadoop_path, get_checkpoint_dir

# Maps each stored table to its ticket ID column.
TICKET_ID_COLUMNS = {TICKETS: "id"} | dict.fromkeys(EVENT_TIME_COLUMNS, "ticket_id")

_HISTORY_PARTITIONS = f"{HISTORY}_folders"
_MIN_ROWS_PER_BUCKET = 50_000
_TARGET_ROWS_PER_BUCKET = 1_000_000


class TicketStore:
    """Ticket tables in a catalog schema, stored under `location` (by default, in the shared checkpoint directory).

    Initialization creates missing tables and registers data written by earlier applications. `buckets` sets the bucket
    count of a new store and defaults to the number of shuffle partitions; an existing store keeps its bucket count.
    Concurrent loads are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        location: str | None = None,
        buckets: int | None = None,
    ):
        self.spark, self.schema = spark, schema
        self.location = (
            f"{location or get_checkpoint_dir(spark) + '/ticket_stores'}/{schema}"
        )
        self.buckets = self._fixed_buckets(buckets)
        create_schema(spark, schema, self.location)
        for table in TICKET_ID_COLUMNS:
            self._open(table)
        columns = ", ".join(SCHEMAS[HISTORY].names).replace(
            "field_name", "url_decode(substr(field, 2)) AS field_name"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {quoted(schema)}.{HISTORY} AS "
            f"SELECT {columns}, delivery, load_id, month_start FROM {self._name(HISTORY)}"
        )

    def load(
        self,
        source: Source,
        since: datetime | None = None,
        until: datetime | None = None,
        delivery: str = "sync",
    ) -> None:
        """Append the rows with `since` <= synced_at < `until` that are not yet stored, preserving source duplicates.

        Loads are idempotent: repeated, overlapping or interrupted loads add no extra duplicates. Sources that hold
        different parts of a helpdesk and may contain identical rows must use different `delivery` names.
        """
        if not delivery.isidentifier():
            raise ValueError("the name of a delivery must be an identifier")
        helpdesk = open_helpdesk(self.spark, source)
        sync_filter = lit(True)
        helpdesk.check(TICKET_ID_COLUMNS)
        if since:
            sync_filter &= col("synced_at") >= timestamp_literal(since)
        if until:
            sync_filter &= col("synced_at") < timestamp_literal(until)
        hot_keys = helpdesk.busy_tickets(*EVENT_TIME_COLUMNS)
        for table in TICKET_ID_COLUMNS:
            source_df = helpdesk[table].where(sync_filter)
            existing_df = (
                self._table(table)
                .where(sync_filter & (col("delivery") == delivery))
                .select(*source_df.columns)
            )
            self._append(
                table,
                (
                    source_df
                    if existing_df.isEmpty()
                    else source_df.exceptAll(existing_df)
                ),
                delivery,
                hot_keys,
            )

    def link_other_tables(self, folder: str) -> None:
        """Register the remaining tables in a source directory, such as users and schedules, as file-backed views."""
        for table in SCHEMAS.keys() - TICKET_ID_COLUMNS.keys():
            fs, path = resolve_hadoop_path(self.spark, table_path(str(folder), table))
            if fs.exists(path):
                publish_folder(
                    self.spark, self.schema, table, fs.makeQualified(path).toString()
                )

    def helpdesk(self) -> Helpdesk:
        """Return the store as a `Helpdesk` that can be used as a report's `source`."""
        return Helpdesk.from_catalog(self.spark, quoted(self.schema))

    def _fixed_buckets(self, requested_buckets: int | None) -> int:
        layout_log = CommitLog(self.spark, f"{self.location}/layout")
        if (layout := layout_log.latest()) is None:
            buckets = requested_buckets or int(
                self.spark.conf.get("spark.sql.shuffle.partitions")
            )
            layout = Commit.after(None, StructType(), {"buckets": buckets}, {})
            layout_log.add(layout)
        return layout.contents["buckets"]

    def _open(self, table: str) -> None:
        table_dir = f"{self.location}/{table}"
        ticket_id_column = TICKET_ID_COLUMNS[table]
        fs, path = resolve_hadoop_path(self.spark, table_dir)
        path_existed = fs.exists(path)
        empty_df = _to_storage_layout(
            table, self.spark.createDataFrame([], SCHEMAS[table]), "", lit("")
        )
        columns_ddl = (
            empty_df.withMetadata(ticket_id_column, {"comment": BUCKET_COMMENT})
            .schema.toNullable()
            .toDDL()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({columns_ddl}) "
            f"USING parquet PARTITIONED BY ({', '.join(['delivery', 'load_id', *_partition_columns(table)])}) "
            f"CLUSTERED BY ({ticket_id_column}) SORTED BY ({ticket_id_column}) INTO {self.buckets} BUCKETS LOCATION {literal(table_dir)}"
        )
        if path_existed:
            self.spark.catalog.recoverPartitions(self._name(table))

    def _append(
        self, table: str, df: DataFrame, delivery: str, hot_keys: HotKeys
    ) -> None:
        """Write one file per bucket in each partition. Hot tickets go to separate files, split by time range."""
        shuffle_keys = [
            pmod(F.hash(TICKET_ID_COLUMNS[table]), lit(self.buckets)),
            *_partition_columns(table).values(),
        ]
        load_id = lit(uuid.uuid4().hex)
        if hot_keys and table in EVENT_TIME_COLUMNS:
            df = hot_keys.with_piece(
                df, to_seconds(EVENT_TIME_COLUMNS[table]), "_piece"
            )
            shuffle_keys.append(when(hot_keys.is_hot(), col("_piece")))
            load_id = concat_ws("_", load_id, when(hot_keys.is_hot(), "busy"))
        repartitioned_df = df.repartition(get_shuffle_partitions(df), *shuffle_keys)
        _to_storage_layout(table, repartitioned_df, delivery, load_id).write.insertInto(
            self._name(table)
        )

    def _name(self, table: str) -> str:
        return f"{quoted(self.schema)}.{_HISTORY_PARTITIONS if table == HISTORY else table}"

    def _table(self, table: str) -> DataFrame:
        return self.spark.table(f"{quoted(self.schema)}.{table}")


def choose_bucket_count(helpdesk: Helpdesk) -> int:
    """Choose a bucket count based on the history size, capped at the number of shuffle partitions.

    Each bucket adds a file to every partition, so small buckets are avoided. The count exceeds the number of cores
    only when there are enough rows to reach the target bucket size.
    """
    history_df = helpdesk[HISTORY]
    max_rows = helpdesk.max_rows(HISTORY)
    target_buckets = max(
        history_df.sparkSession.sparkContext.defaultParallelism,
        max_rows // _TARGET_ROWS_PER_BUCKET,
    )
    return min(
        get_shuffle_partitions(history_df),
        2 + max_rows // _MIN_ROWS_PER_BUCKET,
        target_buckets,
    )


def _to_storage_layout(
    table: str, df: DataFrame, delivery: str, load_id: Column
) -> DataFrame:
    partition_columns = {
        "delivery": lit(delivery),
        "load_id": load_id,
        **_partition_columns(table),
    }
    return (
        df.select(*SCHEMAS[table].names)
        .withColumns(partition_columns)
        .drop("field_name")
    )


def _partition_columns(table: str) -> dict[str, Column]:
    """Return the table-specific partition columns. `field` is prefixed because Spark reads an empty value as null."""
    if table != HISTORY:
        return {}
    return {
        "field": concat(lit("_"), url_encode("field_name")),
        "month_start": month_start("updated"),
    }
