"""Shared infrastructure for streaming jobs: source readers, trigger configuration and stored tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from deskmeter.operators.temporal import combine
from deskmeter.sources.helpdesk import Helpdesk, table_path
from deskmeter.sources.schemas import SCHEMAS
from deskmeter.sources.stored import KeyedTable
from deskmeter.streaming.logs import DailyLog
from deskmeter.workspace import (
    resolve_hadoop_path,
    new_checkpoint_path,
    temporary_tables,
)


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger interval. Without an `interval`, the query processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


AVAILABLE_NOW = Pace()

_NO_BATCH_ID = -1


class StreamJob:
    """A streaming query whose checkpoint and tables are stored under `<store>/<name>`."""

    def __init__(
        self, spark: SparkSession, source: str, name: str, store: str | None, pace: Pace
    ):
        self._spark = spark
        self._source = str(source).rstrip("/")
        self._folder = f"{store}/{name}" if store else new_checkpoint_path(spark, name)
        self._pace = pace

    def read(self, table: str) -> DataFrame:
        """Read a source table as a file stream with its declared schema."""
        fs, path = resolve_hadoop_path(self._spark, table_path(self._source, table))
        if fs.exists(path):
            Helpdesk.from_files(self._spark, self._source).check([table])
        reader = self._spark.readStream.schema(SCHEMAS[table])
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # A plain path must be a directory; a glob pattern also matches a single-file table.
        return reader.parquet(f"{self._source}/{{{table}.parquet}}")

    def table(
        self, name: str, key: Sequence[str], sorted_by: str | None = None
    ) -> KeyedTable:
        """Return a keyed table in the job's directory."""
        return KeyedTable(self._spark, f"{self._folder}/{name}", key, sorted_by)

    def ticket_table(self, name: str, key: Sequence[str]) -> KeyedTable:
        """Return a keyed table sorted by ticket ID, so each batch can read just the rows of its `AffectedTickets`."""
        return self.table(name, key, sorted_by="ticket_id")

    def daily_log(self, name: str, time_column: str) -> DailyLog:
        """Return a log in the job's directory, partitioned by the date of `time_column`."""
        return DailyLog(self._spark, f"{self._folder}/{name}", time_column)

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        result_table: KeyedTable | DailyLog,
        output_mode: str = "append",
    ) -> DataFrame:
        """Call `process_batch` with each micro-batch and its ID, then return the contents of `result_table`.

        The result is empty if no files have arrived yet. An interrupted batch is replayed on restart.
        """

        def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch_with_cleanup)
            .trigger(**trigger)
            .start(checkpointLocation=f"{self._folder}/checkpoint")
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not result_table.exists:
            process_batch(
                self._spark.createDataFrame([], stream_df.schema), _NO_BATCH_ID
            )
        return result_table.read()


def multiplex(streams: Mapping[str, DataFrame]) -> DataFrame:
    """Union several streams, tagging each row with its table name, so that one micro-batch covers all of them."""
    return reduce(
        combine,
        (df.withColumn("table_name", lit(name)) for name, df in streams.items()),
    )


def demultiplex(
    batch_df: DataFrame, streams: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Split a micro-batch of `multiplex(streams)` into one DataFrame per table."""
    return {
        name: batch_df.where(col("table_name") == name).select(*df.columns)
        for name, df in streams.items()
    }
