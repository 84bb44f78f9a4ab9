"""Diff two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when


def compare_versions(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key in either version, with the full `old` and `new` rows as structs.

    `change_type` is 'insert', 'delete', 'update' if any of `compare_cols` differs (null-safe), or 'keep'.
    """

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, struct(*df.columns).alias(name))

    old_values, new_values = (
        struct(*(f"{name}.{column}" for column in compare_cols))
        for name in ("old", "new")
    )
    change_type = (
        when(col("old").isNull(), "insert")
        .when(col("new").isNull(), "delete")
        .when(old_values != new_values, "update")
        .otherwise("keep")
    )
    return (
        pack_as_struct(old_df, "old")
        .join(pack_as_struct(new_df, "new"), list(keys), "full")
        .withColumn("change_type", change_type)
    )
