"""Global running totals that avoid sorting the whole table in a single partition."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, spark_partition_id, struct

from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import get_shuffle_partitions
from deskmeter.operators.joins import broadcast_if_small, lookup_join
from deskmeter.workspace import materialize_and_count, materialize_as_table


def add_exclusive_running_totals(
    df: DataFrame, order_by: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a column per keyword argument with its sum over all preceding rows. `order_by` must be a unique sort key.

    Rows are range-partitioned on the full sort key, so partitions stay balanced even if the leading column is skewed.
    Each partition is summed independently, and a second window over one row per partition supplies its offset.
    """
    partitioned_df = materialize_as_table(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = (
        F.sum(F.sum(amount)).over(offset_window).alias(name)
        for name, amount in amounts.items()
    )
    offsets_df = partitioned_df.groupBy("_range").agg(
        struct(*offset_cols).alias("_carried")
    )
    row_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = {
        name: coalesce_zero(F.sum(amount).over(row_window))
        + coalesce_zero(col("_carried")[name])
        for name, amount in amounts.items()
    }
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets_df, get_shuffle_partitions(df)), "_range"
    )
    return joined_df.withColumns(totals).drop("_range", "_carried")


def add_row_index(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` from a Parquet table and add `place`, a zero-based row index ordered by file and position.

    A DataFrame that is not read directly from files is materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        source_df = df.select(
            *columns,
            metadata["file_path"].alias("_file"),
            metadata["row_index"].alias("_index")
        )
    except AnalysisException:
        return add_row_index(materialize_as_table(df.select(*columns)), *columns)
    # Sort by path length first: Spark numbers its part files, and a longer name means a higher number.
    files = (
        source_df.groupBy("_file")
        .agg((F.max("_index") + 1).alias("rows"))
        .withColumn("width", length("_file"))
    )
    files, file_count = materialize_and_count(files)
    offsets_df = add_exclusive_running_totals(
        files, ["width", "_file"], _first=col("rows")
    ).select("_file", "_first")
    joined_df = lookup_join(source_df, offsets_df, "_file", file_count)
    return joined_df.select(*columns, (col("_first") + col("_index")).alias("place"))
