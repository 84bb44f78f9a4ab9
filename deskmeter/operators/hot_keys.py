"""Detect hot keys: skewed keys with too many rows for a single task.

A single ticket, account or company can make up a large share of a table. Such keys are detected up front from a
small sample, much as Spark's range partitioner computes its bounds. The sample only affects partitioning:
every row is processed, and results do not depend on which keys are detected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, xxhash64
from pyspark.sql.types import NumericType

from deskmeter.functions.times import to_seconds

HOT_KEY_ROWS_SETTING = "spark.deskmeter.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

TASK_ROWS_SETTING = "spark.deskmeter.taskRows"
DEFAULT_TASK_ROWS = 500_000

# Any key outside the MAX_HOT_KEYS most frequent has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 5_000
MAX_SPLITS = 20_000

_SAMPLED_ROWS_AT_THRESHOLD = 100
_SAMPLED_ROWS_PER_SPLIT = 10
_SEED = 1


@dataclass(frozen=True)
class HotKeys:
    """The hot values of a key, and the split points (`cuts`) that divide their rows into evenly sized ranges.

    `key` is a single column or a tuple of columns of any type; for a tuple, `values` holds hashes. `is_bucketed` is
    true if the source tables are already bucketed by the key. `row_count` is the estimated total row count, and
    `hot_row_count` the estimate for the hot keys; both are 0 if unknown.
    """

    key: str | tuple[str, ...]
    values: tuple = ()
    cuts: tuple[float, ...] = ()
    is_bucketed: bool = False
    row_count: int = 0
    hot_row_count: int = 0

    def __bool__(self) -> bool:
        return bool(self.values)

    @property
    def columns(self) -> list[str]:
        """The key column names."""
        return [self.key] if isinstance(self.key, str) else list(self.key)

    @property
    def piece_count(self) -> int:
        """The number of splits per hot key."""
        return len(self.cuts) + 1

    @property
    def has_crowded_position(self) -> bool:
        """Whether one position has more rows than fit in a split, as happens with heavily duplicated rows."""
        return len(set(self.cuts)) < len(self.cuts)

    def is_hot(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return _key_value(self.key).isin(*self.values)

    def without_mass_copies(self, df: DataFrame) -> DataFrame:
        """Deduplicate if heavy duplication is possible, since range splits and salts cannot separate identical rows."""
        return df.distinct() if self.has_crowded_position else df

    def with_piece(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        """Add the index of the split that contains `position`. The index is non-decreasing in `position`."""
        splits = [-math.inf, *sorted(set(self.cuts) or {0.0}), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_position", outputCol="_bucket"
        )
        bucketed = bucketizer.transform(df.withColumn("_position", position))
        # Keep the index non-nullable, or joins on it would push filters into some branches and prevent shuffle reuse.
        return bucketed.select(
            *df.columns, coalesce(col("_bucket").cast("int"), lit(0)).alias(output_col)
        )

    def cut_along(self, df: DataFrame, position: Column) -> HotKeys:
        """Return the same hot keys with split points recomputed for a different `position`."""
        if not self:
            return self
        return replace(
            self,
            cuts=_compute_split_points(
                df.where(self.is_hot()), position, self.piece_count
            ),
        )


def find_hot_keys(
    df: DataFrame,
    key: str | Sequence[str],
    position: Column,
    min_rows: int | None = None,
) -> HotKeys:
    """Find the keys that have more rows than the average shuffle partition, and at least `min_rows`.

    `min_rows` defaults to `spark.deskmeter.hotKeyRows`. Split points are quantiles of the numeric `position`, so splits
    stay balanced even when the data is bursty.
    """
    threshold = min_rows or hot_rows(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_AT_THRESHOLD / threshold)
    key = key if isinstance(key, str) else tuple(key)
    sampled = df.sample(fraction=fraction, seed=_SEED).where(
        _key_value(key).isNotNull()
    )
    values = sampled.select(_key_value(key).alias("value"))
    counts = values.rollup("value").count().where(col("count") >= threshold * fraction)
    top_counts = dict(counts.orderBy(desc("count")).take(MAX_HOT_KEYS + 1))
    total = top_counts.pop(None, 0)
    rows_per_partition = total / get_shuffle_partitions(df)
    hot_values = sorted(
        value for value, count in top_counts.items() if count > rows_per_partition
    )
    hot = HotKeys(key, tuple(hot_values), row_count=round(total / fraction))
    if not hot:
        return hot
    hot_total = sum(top_counts[value] for value in hot.values)
    split_points = _compute_split_points(
        sampled.where(hot.is_hot()),
        position,
        min(MAX_SPLITS, 2 + hot_total // _SAMPLED_ROWS_PER_SPLIT),
    )
    return replace(hot, cuts=split_points, hot_row_count=round(hot_total / fraction))


def to_numeric_position(df: DataFrame, column: str) -> Column:
    """Return `column` as a numeric position for splitting hot keys. Timestamps and dates are converted to seconds."""
    is_numeric = isinstance(df.schema[column].dataType, NumericType)
    return col(column) if is_numeric else to_seconds(column)


def hot_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a key is worth splitting."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the number of partitions for sorting about `row_count` rows, keeping partition size bounded as data grows.

    Partitions average at most `spark.deskmeter.taskRows` rows. Inputs too small to be worth splitting use fewer than
    the configured number of shuffle partitions.
    """
    spark = df.sparkSession
    min_partitions = math.ceil(row_count / get_rows_per_task(spark))
    return max(
        min_partitions, min(get_shuffle_partitions(df), row_count // hot_rows(spark)), 1
    )


def _key_value(key: str | tuple[str, ...]) -> Column:
    """Return the key column, or a composite key's hash. Hashing as strings lets different integer widths match."""
    return (
        col(key)
        if isinstance(key, str)
        else xxhash64(*(col(column).cast("string") for column in key))
    )


def _compute_split_points(
    df: DataFrame, position: Column, num_splits: int
) -> tuple[float, ...]:
    probabilities = [i / num_splits for i in range(1, num_splits)]
    return tuple(
        df.select(position.alias("position")).approxQuantile(
            "position", probabilities, 0.25 / num_splits
        )
    )
