"""Skew-resistant joins and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, when

from deskmeter.functions.values import all_of
from deskmeter.operators.hot_keys import HotKeys, find_hot_keys, get_shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.deskmeter.broadcastRows"
DEFAULT_BROADCAST_ROWS = 500_000

# Salts are hash-partitioned, so several per task are needed for an even distribution.
_SALTS_PER_TASK = 4


def broadcast_if_small(lookup: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast `lookup` if `max_rows`, a known upper bound on its size, is within `spark.deskmeter.broadcastRows`.

    Larger lookups fall back to a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return broadcast(lookup) if is_broadcastable(lookup, max_rows) else lookup


def is_broadcastable(lookup: DataFrame, max_rows: int) -> bool:
    """Return whether a lookup of at most `max_rows` rows is small enough to broadcast."""
    return max_rows <= int(
        lookup.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
        )
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to a `lookup` with few rows per key, salting hot keys to spread them across tasks.

    The salt is a hash of the row, so it is deterministic across task retries. In a "right" join, a hot key's lookup
    row also appears unmatched once for each salt value that none of the key's rows hashed to.
    """
    if not hot:
        return df.join(lookup, list(on), how)
    num_salts = when(
        hot.is_hot(), min(hot.piece_count, _SALTS_PER_TASK * get_shuffle_partitions(df))
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash("*"), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Detect hot keys in `df`, then run a `salted_join`. Detection rescans `df`, so it should be cheap to read."""
    return salted_join(
        df, lookup, [key], find_hot_keys(df, key, F.hash(*df.columns)), how
    )


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, max_rows: int, how: str = "inner"
) -> DataFrame:
    """Join a narrow `lookup` of at most `max_rows` rows, by broadcast if it is small and by `skew_join` otherwise."""
    if is_broadcastable(lookup, max_rows):
        return df.join(broadcast(lookup), key, how)
    return skew_join(df, lookup, key, how)


def semi_join(df: DataFrame, keys_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Keep the rows whose `hot.key` is in the deduplicated `keys_df`. Hot-key rows are filtered without a shuffle."""
    if not hot:
        return df.join(keys_df, hot.columns, "left_semi")
    hot_keys_df = broadcast_if_small(keys_df.where(hot.is_hot()), len(hot.values))
    non_hot_matches = df.where(~hot.is_hot()).join(keys_df, hot.columns, "left_semi")
    return non_hot_matches.union(
        df.where(hot.is_hot()).join(hot_keys_df, hot.columns, "left_semi")
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the `on` columns using null-safe equality."""
    aliases = {column: f"_other_{column}" for column in on}
    join_condition = all_of(
        col(column).eqNullSafe(col(alias)) for column, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )
