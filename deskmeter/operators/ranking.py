"""Top-N rows, exact percentiles and trailing totals per group, without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, lit, sequence, when


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, numbered from 1 in `rank_col`.

    Spark pushes the limit down to each map task, so at most `n` rows per key and task are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn(rank_col, row_number)
        .where(col(rank_col) <= n)
        .withColumn(rank_col, col(rank_col).cast("long"))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def exact_percentiles(
    histogram: DataFrame, keys: Sequence[str], percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles, `size` and `mean` per key from a (keys, value, count) histogram.

    Only each key's distinct values are sorted, so this suits low-cardinality values such as whole minutes.
    """
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(window.orderBy("value")),
            "size": F.sum("count").over(window),
        }
    )
    return cumulative.groupBy(*keys, "size").agg(
        (F.sum(col("value").cast("double") * col("count")) / F.sum("count")).alias(
            "mean"
        ),
        *(
            F.min(
                when(col("reached") * 100 >= col("size") * percentile, col("value"))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )


def explode_trailing_days(daily_df: DataFrame, date_col: str, days: int) -> DataFrame:
    """Replicate each row of a daily aggregate for its own date and the next `days - 1` dates, adding `days_ago`.

    Grouping the result by `date_col` gives trailing totals without a window over the whole series.
    """
    exploded = daily_df.withColumn("days_ago", explode(sequence(lit(0), lit(days - 1))))
    return exploded.withColumn(date_col, date_add(date_col, col("days_ago")))
