"""Append-only logs of streamed rows. Each micro-batch is written exactly once, even if it is replayed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, collect_set

from deskmeter.functions.times import to_utc_date
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.joins import is_broadcastable, null_safe_join, salted_join
from deskmeter.sources.stored import PartitionedTable
from deskmeter.workspace import materialize_and_count


class DailyLog(PartitionedTable):
    """A log partitioned by event date, so that a micro-batch rereads only the affected partitions."""

    def __init__(self, spark: SparkSession, location: str, time_column: str):
        super().__init__(spark, location, {"date": to_utc_date(time_column)})
        self._time_column = time_column

    def add(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it is already committed, and return its stored rows."""
        if self.marks.get("batch") != batch_id:
            self.append(df, batch=batch_id)
        return self.last_written()

    def add_unseen(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like `add`, but deduplicate the rows within the batch and against the log first.

        The full-row comparison is limited to logged rows with the same ticket ID and timestamp.
        """
        new_df = df.distinct()
        if self.exists:
            existing_df = self.matching(
                df, ["ticket_id", self._time_column], self._time_column
            )
            new_df = null_safe_join(new_df, existing_df, df.columns, "left_anti")
        return self.add(new_df, batch_id)

    def matching(
        self,
        df: DataFrame,
        join_keys: Sequence[str],
        time_column: str,
        earlier: bool = False,
    ) -> DataFrame:
        """Return the logged rows that match `df` on `join_keys`.

        `time_column` must be one of the join keys and determines which date partitions are read. If `earlier` is true,
        rows from the latest batch are excluded.
        """
        keys_df, key_count = materialize_and_count(df.select(*join_keys).distinct())
        days = keys_df.agg(collect_set(to_utc_date(time_column))).first()[0]
        log_df = (self.read_earlier if earlier else self.read)(
            {f"date={day}" for day in days}
        )
        if is_broadcastable(keys_df, key_count):
            return log_df.join(broadcast(keys_df), list(join_keys), "left_semi")
        hot_keys = find_hot_keys(log_df, join_keys[0], F.hash(*log_df.columns))
        return salted_join(log_df, keys_df, join_keys, hot_keys, "left_semi")
