"""Temporal operators on change logs: versioning, state intervals, as-of joins, overlap joins and interval merging.

A change log has a key, a timestamp `at` and one column per attribute. An attribute column holds `change_entry(value)`
on the rows that set it and null on all others, which distinguishes "set to null" from "not set". Changes with the same
timestamp are applied in value order, nulls first.

Operators without a `keys` parameter use the key columns of `hot`, which may be a composite key. Each operator unions
and sorts its inputs instead of joining them on the key, so its cost scales with the input and output row counts, never
with their product.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dense_rank,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from deskmeter.functions.times import timestamp_literal, seconds_between
from deskmeter.functions.values import all_not_null, coalesce_zero
from deskmeter.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    get_rows_per_task,
    estimate_partition_count,
)
from deskmeter.operators.joins import salted_join
from deskmeter.operators.timeline import (
    Scan,
    Timeline,
    following,
    latest,
    max_before,
    previous,
    running_count,
    running_max,
)
from deskmeter.vocabulary import END_OF_TIME
from deskmeter.workspace import materialize


def change_entry(value: Column) -> Column:
    """Build a change log entry that sets an attribute to `value`, which may be null."""
    return struct(value.alias("value"))


def combine(first: DataFrame, second: DataFrame) -> DataFrame:
    """Union two DataFrames by name, filling missing columns with null."""
    return first.unionByName(second, allowMissingColumns=True)


def _get_attribute_columns(changes_df: DataFrame, hot: HotKeys) -> list[str]:
    return [
        column for column in changes_df.columns if column not in (*hot.columns, "at")
    ]


def build_versions(
    df: DataFrame, keys: Sequence[str], value_col: str, hot: HotKeys
) -> DataFrame:
    """Number each key's distinct (`at`, value) rows and add their validity interval [valid_from, valid_until).

    Duplicates are adjacent after sorting, so keeping the last one deduplicates without a hash table of all rows. If
    `hot` has a row count, it determines the number of partitions.
    """

    def repartition_by_key(non_hot_df: DataFrame) -> DataFrame:
        return non_hot_df.repartition(num_partitions, *keys)

    num_partitions = estimate_partition_count(df, hot.row_count)
    version = struct("at", value_col)
    order = ["at", value_col]
    is_large = hot.row_count > get_rows_per_task(df.sparkSession)
    # Hot key splits are already deduplicated, so their summaries can use a plain row count.
    rank_scan = replace(
        running_count(),
        over_rows=lambda _, window: dense_rank().over(window).cast("long"),
    )
    return (
        Timeline.of(
            df.select(*keys, *order),
            keys,
            order,
            hot,
            deal=repartition_by_key if is_large else None,
        )
        .scan(version_number=rank_scan, _next=following(version))
        .rows()
        .where(~version.eqNullSafe(col("_next")))
        .select(
            *keys,
            "version_number",
            value_col,
            col("at").alias("valid_from"),
            coalesce("_next.at", timestamp_literal(END_OF_TIME)).alias("valid_until"),
            col("_next.at").isNull().alias("is_current"),
        )
    )


def build_state_intervals(
    changes_df: DataFrame, hot: HotKeys, until: Column, **scans: Scan
) -> DataFrame:
    """Return one row per change, with the state of every attribute during [start, end), up to the next change.

    Intervals are truncated at `until`, and zero-length intervals are kept. Extra `scans` run on the raw changes,
    before forward filling.
    """
    attributes = _get_attribute_columns(changes_df, hot)
    state_scans = {attribute: latest(col(attribute)) for attribute in attributes}
    return (
        Timeline.of(changes_df, hot.columns, ["at", *attributes], hot)
        .scan(**state_scans, **scans, end=following(col("at")))
        .rows()
        .withColumn("end", greatest("at", least("end", until)))
        .withColumnRenamed("at", "start")
    )


def filter_transitions(timeline: Timeline, value_col: str) -> Timeline:
    """Keep the rows whose non-null `value_col` differs from the previous value, which is added as `came_from`."""
    return timeline.scan(came_from=previous(col(value_col))).where(
        ~col(value_col).eqNullSafe(col("came_from"))
    )


def as_of_join(
    df: DataFrame, at: Column, changes_df: DataFrame, hot: HotKeys
) -> DataFrame:
    """Add each attribute's value as of `at` to `df`, including changes made at exactly that time.

    Exact duplicates in `df` may be removed.
    """
    attributes = _get_attribute_columns(changes_df, hot)
    union_df = combine(
        changes_df.withColumnRenamed("at", "_at"),
        df.withColumns({"_at": at, "_asks": lit(True)}),
    )
    return (
        Timeline.of(union_df, hot.columns, ["_at", "_asks", *attributes], hot)
        .scan(**{attribute: latest(col(attribute)) for attribute in attributes})
        .rows()
        .where("_asks")
        .select(
            *df.columns,
            *(col(f"{attribute}.value").alias(attribute) for attribute in attributes),
        )
    )


def join_latest_before(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    keep_ties: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Left join each `left` row to its key's latest `right` row with `right_time_col` strictly before `left_time_col`.

    Ties go to the greatest row by its other columns, in order; with `keep_ties`, each tied row produces an output row.
    The right columns are null if there is no match, and a null key or time never matches. Both sides are deduplicated.
    Non-key column names must differ between the two sides.
    """
    right_cols = [name for name in right.columns if name not in keys]
    if conflicting_cols := sorted(set(right_cols) & set(left.columns)):
        raise ValueError(f"both sides have the columns {conflicting_cols}")
    right, can_match = right.where(all_not_null(*keys, right_time_col)), all_not_null(
        *keys, left_time_col
    )
    payload = struct([right_time_col] if keep_ties else right_cols)
    candidates_df = right.select(
        *keys, col(right_time_col).alias("_at"), payload.alias("_right")
    )
    probe_df = left.where(can_match).select(
        *keys, col(left_time_col).alias("_at"), struct("*").alias("_left")
    )
    timeline = Timeline.of_any(
        combine(probe_df, candidates_df), keys, ["_at", "_right"], hot
    ).distinct()
    filled_df = timeline.scan(_right=latest(col("_right"))).rows()
    joined_df = filled_df.where(col("_left").isNotNull()).select("_left.*", "_right.*")
    if keep_ties:
        # The join on (keys, time) can only be skewed within a key that is already hot.
        join_keys = [*keys, right_time_col]
        hot_join_keys = HotKeys(right_time_col)
        if timeline.pieces is not None:
            joined_df = materialize(joined_df)
            hot_join_keys = find_hot_keys(joined_df, join_keys, F.hash("*"))
        joined_df = salted_join(
            joined_df, right.distinct(), join_keys, hot_join_keys, "left"
        )
    unmatched_df = combine(
        left.where(~can_match).distinct(), right.select(*right_cols).limit(0)
    )
    return unmatched_df.unionByName(joined_df)


def next_event_join(
    df: DataFrame,
    at: Column,
    events_df: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    output_col: str,
) -> DataFrame:
    """Add `output_col` to `df` with the time of the key's first event at or after `at`, or null if there is none.

    Exact duplicates in `df` may be removed.
    """
    event_times_df = events_df.select(
        *keys, col("at").alias("_at"), col("at").alias(output_col)
    )
    union_df = combine(df.withColumns({"_at": at, "_asks": lit(True)}), event_times_df)
    return (
        Timeline.of(union_df, keys, ["_at", output_col], hot)
        .scan(_next=following(col(output_col)))
        .rows()
        .where("_asks")
        .select(*df.columns, col("_next").alias(output_col))
    )


def overlap_join(
    spans_df: DataFrame,
    start_col: str,
    end_col: str,
    versions_df: DataFrame,
    hot: HotKeys,
) -> DataFrame:
    """Split distinct spans into one segment [overlap_start, overlap_end) per overlapping version of the same key.

    `versions_df` is the output of `build_versions`. Time before a key's first version forms a segment with
    `version_number` 0 and a null value. The versions in effect at a span's endpoints bound the range of version
    numbers it overlaps, so only that range is joined.
    """
    version = col("version_number")
    changes_df = versions_df.select(
        *hot.columns,
        col("valid_from").alias("at"),
        change_entry(version).alias("version_number"),
    )
    endpoints_df = spans_df.where(col(start_col) < col(end_col)).withColumn(
        "_end", explode(array(start_col, end_col))
    )
    span_versions_df = (
        as_of_join(endpoints_df, col("_end"), changes_df, hot)
        .groupBy(*spans_df.columns)
        .agg(
            F.min(coalesce_zero(version)).alias("_first"),
            F.max(coalesce_zero(version)).alias("_last"),
        )
        .select(*spans_df.columns, explode(sequence("_first", "_last")).alias("_met"))
        .withColumn("version_number", greatest("_met", lit(1)))
    )
    # The segment before the first version joins to version 1, only to use its `valid_from` as the segment's end.
    in_version = col("_met") > 0
    overrides = {
        name: when(in_version, col(name))
        for name in versions_df.columns
        if name not in hot.columns
    }
    overrides |= {
        "version_number": col("_met"),
        "valid_until": overrides["valid_until"].otherwise(col("valid_from")),
    }
    return (
        salted_join(
            span_versions_df, versions_df, [*hot.columns, "version_number"], hot, "left"
        )
        .withColumns(overrides)
        .drop("_met")
        .withColumns(
            {
                "overlap_start": greatest(start_col, "valid_from"),
                "overlap_end": least(end_col, "valid_until"),
            }
        )
        .where(col("overlap_start") < col("overlap_end"))
    )


def with_span_start(
    df: DataFrame, start_col: str, end_col: str, hot: HotKeys, max_gap: int = 0
) -> DataFrame:
    """Sessionize each key's distinct intervals into spans with gaps of at most `max_gap` seconds, adding `span_start`.

    For point events, pass the same column as `start_col` and `end_col`.
    """
    is_new_span = coalesce(seconds_between("_reach", start_col) > max_gap, lit(True))
    return (
        Timeline.of(df, hot.columns, [start_col], hot)
        .distinct()
        .scan(_reach=max_before(col(end_col)))
        .scan(span_start=running_max(when(is_new_span, col(start_col))))
        .rows()
        .drop("_reach")
    )


def compute_concurrency_deltas(
    intervals_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the net `change` in each key's number of active [start, end) intervals at each position `at`."""
    endpoints = [
        struct(col(name).alias("at"), lit(delta).alias("by"))
        for name, delta in (("start", 1), ("end", -1))
    ]
    return (
        intervals_df.where(col("start") < col("end"))
        .select(*keys, inline(array(*endpoints)))
        .groupBy(*keys, "at")
        .agg(F.sum("by").alias("change"))
        .where(col("change") != 0)
    )
