"""Overlap join between two sets of intervals, where intervals within a set may also overlap.

No single bin width suits real data: long intervals would be replicated across thousands of narrow bins, and short ones
compared with everything in a wide bin. The join therefore uses several levels of bins. An interval's native level is
the narrowest whose width is at least its length. It is the host of one or two bins there, and probes the wider levels.
Each pair is matched exactly once: at the longer interval's native level, in the bin that contains the start of the
overlap. Probe rows are never compared with each other.

Binning only pays off for dense keys. If a key has few intervals on the left, each of its intervals is shuffled once,
directly to the widest bin, and every right interval is compared with those few.

Hot keys are also split into time ranges, and a pair is matched in the split that contains the start of its overlap.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    shiftright,
    struct,
    when,
)

from deskmeter.functions.times import DAY, HOUR, MINUTE
from deskmeter.functions.values import all_not_null
from deskmeter.operators.hot_keys import HotKeys, find_hot_keys, to_numeric_position
from deskmeter.operators.joins import is_broadcastable, salted_join
from deskmeter.workspace import materialize_and_count

DEFAULT_BIN_WIDTHS = (5 * MINUTE, 3 * HOUR, 4 * DAY, 128 * DAY)

_UNBOUNDED = 1 << 62
_MAX_UNBINNED_SPANS = 32


def intersect_intervals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_span: tuple[str, str],
    right_span: tuple[str, str],
    bin_widths: Sequence[int] = DEFAULT_BIN_WIDTHS,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return one row for each pair of rows with equal keys and overlapping [start, end) spans.

    The output has the columns of both inputs plus `overlap_start` and `overlap_end`; non-key column names must differ.
    Spans may be timestamps, dates or numbers. `bin_widths` must be ascending, in seconds or in the unit of the numeric
    spans, and only affects performance. Spans that are merely adjacent, are empty or have a null bound never match, nor
    do null keys. Duplicate rows each match. Rows per key in `left` are counted eagerly. If `hot` is omitted, both
    inputs are scanned once more to detect hot keys.
    """
    right_cols = [name for name in right.columns if name not in keys]
    if duplicate_cols := sorted(set(right_cols) & set(left.columns)):
        raise ValueError(f"both sides have the columns {duplicate_cols}")
    left_df = _prepare_spans(left, keys, left_span, "_left")
    right_df = _prepare_spans(right, keys, right_span, "_right")
    if hot is None:
        hot = find_hot_keys(
            left_df.select(*keys, "_first").union(right_df.select(*keys, "_first")),
            keys,
            col("_first"),
        )
    widths = [*bin_widths, _UNBOUNDED]
    left_df, right_df = _flag_dense_keys(left_df, right_df, keys, hot)

    start = greatest(col("_left")[left_span[0]], col("_right")[right_span[0]])
    end = least(col("_left")[left_span[1]], col("_right")[right_span[1]])
    # Emit each pair once: of the bins or splits both spans cover, the overlap starts in the one where either starts.
    is_first_match = (col("_left_bin") | col("_right_bin")) & (
        col("_left_piece") | col("_right_piece")
    )
    return (
        _assign_bins(left_df, keys, "_left", widths, hot)
        .join(
            _assign_bins(right_df, keys, "_right", widths, hot),
            [*keys, "_piece", "_left_hosts", "_level", "_bin"],
        )
        .where(is_first_match & (start < end))
        .select(
            "_left.*",
            *(col("_right")[name].alias(name) for name in right_cols),
            "_left",
            "_right",
        )
        .withColumns({"overlap_start": start, "overlap_end": end})
        .drop("_left", "_right")
    )


def _prepare_spans(
    df: DataFrame, keys: Sequence[str], span: tuple[str, str], side: str
) -> DataFrame:
    start, end = span
    return df.where(all_not_null(*keys, start) & (col(start) < col(end))).select(
        *keys,
        struct("*").alias(side),
        floor(to_numeric_position(df, start)).cast("long").alias("_first"),
        floor(to_numeric_position(df, end)).cast("long").alias("_last"),
    )


def _flag_dense_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], hot: HotKeys
) -> list[DataFrame]:
    """Set `_crowded` on both sides for keys with more than `_MAX_UNBINNED_SPANS` spans on the left."""
    key_flags = left_df.groupBy(*keys).agg(
        (count("*") > _MAX_UNBINNED_SPANS).alias("_crowded")
    )
    dense_keys, num_dense_keys = materialize_and_count(key_flags.where("_crowded"))
    if is_broadcastable(dense_keys, num_dense_keys):
        return [
            spans.join(broadcast(dense_keys), list(keys), "left")
            for spans in (left_df, right_df)
        ]
    return [
        salted_join(spans, dense_keys, keys, hot, "left")
        for spans in (left_df, right_df)
    ]


def _assign_bins(
    spans: DataFrame,
    keys: Sequence[str],
    side: str,
    widths: Sequence[int],
    hot: HotKeys,
) -> DataFrame:
    """Explode each span into one row per split and bin where it may match, flagging whether the span starts there."""
    if hot:
        spans = hot.with_piece(
            hot.with_piece(spans, col("_first"), "_from"), col("_last"), "_to"
        )
    split_ids = (
        when(hot.is_hot(), sequence("_from", "_to")).otherwise(lit([0]))
        if hot
        else lit([0])
    )

    # Tie-break: if both spans have the same native level, the left one is the host.
    is_left = side == "_left"
    length = col("_last").cast("double") - col("_first")
    native_level = sum(((length > width).cast("int") for width in widths[:-1]), lit(0))
    last_role = lit(2 * len(widths) - 1)
    roles = sequence(
        when(col("_crowded"), 2 * native_level + int(is_left)).otherwise(last_role),
        last_role,
    )
    role = col("_role")
    width = lit(widths)[col("_level")]
    return (
        spans.select(
            *keys,
            side,
            "_first",
            "_last",
            "_crowded",
            posexplode(split_ids).alias("_nth_piece", "_piece"),
        )
        .select("*", posexplode(roles).alias("_nth_role", "_role"))
        .withColumns({"_level": shiftright(role, 1), "_left_hosts": role % 2 == 1})
        .where((col("_nth_role") == 0) | (col("_left_hosts") != is_left))
        .select(
            "*",
            posexplode(
                sequence(_bin_index("_first", width), _bin_index("_last", width))
            ).alias("_nth_bin", "_bin"),
        )
        .withColumns(
            {
                f"{side}_piece": col("_nth_piece") == 0,
                f"{side}_bin": col("_nth_bin") == 0,
            }
        )
        .select(
            *keys,
            "_piece",
            "_left_hosts",
            "_level",
            "_bin",
            side,
            f"{side}_piece",
            f"{side}_bin",
        )
    )


def _bin_index(position_col: str, width: Column) -> Column:
    return floor(col(position_col) / width)
