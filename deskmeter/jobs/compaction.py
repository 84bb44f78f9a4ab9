"""Deduplicate the raw field history and partition it by field and month for reporting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, url_encode

from deskmeter.functions.times import DAY, month_label, month_start, seconds_between
from deskmeter.plans.events import CHANGE_COLUMNS
from deskmeter.sources.catalog import DEFAULT_SCHEMA
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.sources.stored import PartitionedTable
from deskmeter.workspace import new_checkpoint_path


def history_compaction(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Write deduplicated changes with their earliest sync time, and return row counts per field and month.

    Output counts are computed by reading back the written table. A row is late if it was synced more than a day after
    its event time. A rerun rewrites only the partitions that changed. The view `schema.compacted_history` exposes the
    current partitions.
    """
    history = open_helpdesk(spark, source)[HISTORY]
    compacted_table = compacted_history(
        spark, store or new_checkpoint_path(spark, "compaction")
    )
    compacted_table.replace(
        history.groupBy(*CHANGE_COLUMNS).agg(F.min("synced_at").alias("synced_at"))
    )
    compacted_table.publish(schema, "compacted_history")

    partition_columns = ["field_name", month_start("updated").alias("month_start")]
    output_counts = (
        compacted_table.read()
        .groupBy(*partition_columns)
        .agg(
            count("*").alias("rows_kept"),
            count_if(seconds_between("updated", "synced_at") > DAY).alias("late_rows"),
            count_distinct("ticket_id").alias("ticket_count"),
        )
    )
    input_counts = history.groupBy(*partition_columns).agg(
        count("*").alias("rows_read")
    )
    return input_counts.join(output_counts, ["field_name", "month_start"], "left")


def compacted_history(spark: SparkSession, store: str) -> PartitionedTable:
    """Return the compacted history table, partitioned by `field=<name>/month=<YYYY-MM>`.

    It has the same columns as the raw history.
    """
    partition_by = {"field": url_encode("field_name"), "month": month_label("updated")}
    return PartitionedTable(spark, f"{store}/{HISTORY}", partition_by)
