"""Materialize intermediate results in a shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_block_tables: ContextVar[list | None] = ContextVar("tables_of_block", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory configured in `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="deskmeter-"))
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for `location`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and truncate the lineage."""
    spark = rows.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


def materialize_as_table(
    rows: DataFrame, compression: str | None = None, folders: str | None = None
) -> DataFrame:
    """Like `materialize`, but write Parquet, which provides compression, column pruning and size statistics.

    Iterative jobs need this: a checkpoint inherits its plan's size estimate, which each later join multiplies. The
    table is written to a new directory that is deleted when the application or the `temporary_tables` block exits.
    If `folders` is given, the table is partitioned by that column, which moves to the end of the schema.
    """
    return _write_and_reload(
        rows, partial(rows.write.parquet, partitionBy=folders, compression=compression)
    )


def materialize_without_bucketed_scan(rows: DataFrame) -> DataFrame:
    """Like `materialize_as_table`, but disable bucketed scans so reads are not limited to one task per bucket."""
    spark = rows.sparkSession
    unbucketed_session = rows.sparkSession.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            unbucketed_session.conf.set(key, value)
    unbucketed_session.conf.set("spark.sql.sources.bucketing.enabled", "false")
    # A union runs in the session of its first DataFrame.
    return _write_and_reload(
        rows,
        unbucketed_session.createDataFrame([], rows.schema)
        .limit(0)
        .union(rows)
        .write.parquet,
    )


def _write_and_reload(rows: DataFrame, write_fn: Callable[[str], None]) -> DataFrame:
    spark = rows.sparkSession
    output_dir = new_checkpoint_path(spark, "step")
    write_fn(output_dir)
    fs, path = resolve_hadoop_path(spark, output_dir)
    fs.deleteOnExit(path)
    if (temp_tables := _block_tables.get()) is not None:
        temp_tables.append((fs, path))
    return spark.read.schema(rows.schema).parquet(output_dir)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the tables materialized in this block on exit, so they do not accumulate in long-running jobs."""
    temp_tables = []
    token = _block_tables.set(temp_tables)
    try:
        yield
    finally:
        _block_tables.reset(token)
        for fs, path in temp_tables:
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)


def materialize_and_aggregate(
    rows: DataFrame,
    agg_expr: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize_as_table,
) -> tuple[DataFrame, Any]:
    """Materialize `rows` and compute one aggregate in the same pass."""
    observation = Observation()
    materialized_df = materialize_fn(
        rows.observe(observation, agg_expr.alias("measure"))
    )
    return materialized_df, observation.get["measure"]


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` as a table and count them in the same pass."""
    return materialize_and_aggregate(rows, count("*"))
