"""Skew-aware window functions over each key's ordered rows that never process a hot key in a single task.

Non-hot keys use a plain window. The rows of a hot key are range-partitioned into splits (`pieces`), and the same
window is applied to each split. State that crosses splits, such as the previous value or the running total, is
carried over by a second window over one summary row per split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from deskmeter.functions.times import to_seconds
from deskmeter.functions.values import all_of, coalesce_zero
from deskmeter.operators.hot_keys import (
    HotKeys,
    find_hot_keys,
    to_numeric_position,
    get_shuffle_partitions,
    estimate_partition_count,
)
from deskmeter.workspace import materialize, materialize_without_bucketed_scan

_SPLIT_COLUMN = "_piece"


@dataclass(frozen=True)
class Scan:
    """A window function decomposed so that it can be computed per split and then combined."""

    value: Column
    over_rows: Callable[[str, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    over_pieces: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def latest(value: Column) -> Scan:
    """Return a scan for the last non-null `value` up to and including the current row."""
    return Scan(value, _forward_fill, _last_in_split, _last_before, coalesce)


def previous(value: Column) -> Scan:
    """Return a scan for the last non-null `value` before the current row."""
    return Scan(value, _last_before, _last_in_split, _last_before, coalesce)


def following(value: Column) -> Scan:
    """Return a scan for the first non-null `value` after the current row."""
    return Scan(value, _first_after, _first_in_split, _first_after, coalesce)


def running_sum(value: Column) -> Scan:
    """Return a scan for the sum of `value` up to and including the current row and its ties. Nulls count as 0."""
    return Scan(
        coalesce_zero(value),
        over_rows=lambda name, window: F.sum(name).over(window),
        summarize=lambda values, _: F.sum(values),
        over_pieces=lambda name, window: F.sum(name).over(_preceding_frame(window)),
        combine=lambda split_sum, carry: split_sum + coalesce_zero(carry),
    )


def running_count(condition: Column | None = None) -> Scan:
    """Return a scan for the running count of rows matching `condition`, or the row number if it is omitted."""
    return running_sum(lit(1) if condition is None else condition.cast("int"))


def running_max(value: Column) -> Scan:
    """Return a scan for the maximum `value` up to and including the current row and its ties."""
    return Scan(
        value,
        lambda name, window: F.max(name).over(window),
        _max_in_split,
        _max_before,
        greatest,
    )


def max_before(value: Column) -> Scan:
    """Return a scan for the maximum `value` before the current row."""
    return Scan(value, _max_before, _max_in_split, _max_before, greatest)


def overall_max(value: Column) -> Scan:
    """Return a scan for the maximum `value` across all rows of the key."""
    return Scan(value, _max_overall, _max_in_split, _max_overall, greatest)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _forward_fill(name: str, window: WindowSpec) -> Column:
    return last(name, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _last_before(name: str, window: WindowSpec) -> Column:
    return last(name, ignorenulls=True).over(_preceding_frame(window))


def _first_after(name: str, window: WindowSpec) -> Column:
    # `first` over an unbounded following frame is quadratic in Spark; `lead` is linear.
    return expr(f"lead(`{name}`) IGNORE NULLS").over(window)


def _max_before(name: str, window: WindowSpec) -> Column:
    return F.max(name).over(_preceding_frame(window))


def _max_overall(name: str, window: WindowSpec) -> Column:
    return F.max(name).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _max_in_split(value: Column, _order: Column) -> Column:
    return F.max(value)


def _last_in_split(value: Column, order: Column) -> Column:
    return max_by(value, when(value.isNotNull(), order))


def _first_in_split(value: Column, order: Column) -> Column:
    return min_by(value, when(value.isNotNull(), order))


def materialize_if_skewed(df: DataFrame, hot: HotKeys) -> DataFrame:
    """Materialize an expensive input if there are hot keys, since a timeline then reads it more than once."""
    return materialize(df) if hot else df


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered. All scans and filters share a single shuffle of the non-hot keys."""

    keys: tuple[str, ...]
    order: tuple[str, ...]
    ordinary: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys,
        position: Column | None = None,
        deal: Callable[[DataFrame], DataFrame] | None = None,
    ) -> Timeline:
        """Build a timeline from `df`, partitioned by `keys` and sorted by `order` ascending, nulls first.

        Hot keys are split on `position`, which defaults to the leading timestamp column of `order`. Only their rows
        are deduplicated; call `distinct` if duplicates would affect the result. `deal` overrides the default
        repartitioning of non-hot keys and must also keep all rows of a key in one partition.
        """

        def partition_by_key(non_hot_df: DataFrame) -> DataFrame:
            if hot.is_bucketed:
                return non_hot_df
            return deal(non_hot_df) if deal else non_hot_df.repartition(*keys)

        if not hot:
            return cls(tuple(keys), tuple(order), partition_by_key(df))
        is_split = all_of([hot.is_hot(), *(col(key).isNotNull() for key in keys)])
        hot_df = hot.without_mass_copies(df.where(is_split))
        if hot.is_bucketed:
            hot_df = materialize_without_bucketed_scan(hot_df)
        splits_df = hot.with_piece(
            hot_df,
            to_seconds(order[0]) if position is None else position,
            _SPLIT_COLUMN,
        )
        # An explicit partition count stops AQE from coalescing the splits. `distinct` needs every column, which
        # prevents column pruning, so the windows and the summaries all reuse this shuffle.
        num_partitions = max(
            get_shuffle_partitions(df), estimate_partition_count(df, hot.hot_row_count)
        )
        splits_df = splits_df.repartition(
            num_partitions, *keys, _SPLIT_COLUMN
        ).distinct()
        return cls(
            tuple(keys), tuple(order), partition_by_key(df.where(~is_split)), splits_df
        )

    @classmethod
    def of_any(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        hot: HotKeys | None = None,
    ) -> Timeline:
        """Like `of`, but `order` may start with a timestamp, date or number. Detects hot keys if `hot` is omitted."""
        position = to_numeric_position(df, order[0])
        return cls.of(
            df,
            keys,
            order,
            find_hot_keys(df, keys, position) if hot is None else hot,
            position,
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Timeline:
        """Apply a row-wise transformation, which must pass through any columns it does not use."""
        return replace(
            self,
            ordinary=func(self.ordinary),
            pieces=None if self.pieces is None else func(self.pieces),
        )

    def where(self, condition: Column) -> Timeline:
        """Filter rows by `condition`; later scans see only the remaining rows."""
        return self.transform(lambda df: df.where(condition))

    def distinct(self) -> Timeline:
        """Remove exact duplicates from the timeline's input rows."""
        return replace(self, ordinary=self.ordinary.distinct())

    def scan(self, **scans: Scan) -> Timeline:
        """Add or replace one column per scan."""
        non_hot_df = self._over_rows(self.ordinary, self.keys, scans)
        return replace(
            self,
            ordinary=non_hot_df,
            pieces=None if self.pieces is None else self._over_pieces(scans),
        )

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added by scans."""
        return (
            self.ordinary
            if self.pieces is None
            else self.ordinary.unionByName(self.pieces.drop(_SPLIT_COLUMN))
        )

    def _over_rows(
        self, df: DataFrame, keys: Sequence[str], scans: dict[str, Scan]
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        values_df = df.withColumns({name: scan.value for name, scan in scans.items()})
        return values_df.withColumns(
            {name: scan.over_rows(name, window) for name, scan in scans.items()}
        )

    def _over_pieces(self, scans: dict[str, Scan]) -> DataFrame:
        split_keys = [*self.keys, _SPLIT_COLUMN]
        carry_cols = {name: f"_carried_{name}" for name in scans}
        summaries_df = self.pieces.groupBy(*split_keys).agg(
            *(
                scan.summarize(scan.value, struct(*self.order)).alias(name)
                for name, scan in scans.items()
            )
        )
        window = Window.partitionBy(*self.keys).orderBy(_SPLIT_COLUMN)
        carry_df = summaries_df.select(
            *split_keys,
            *(
                scan.over_pieces(name, window).alias(carry_cols[name])
                for name, scan in scans.items()
            ),
        )
        # Every split has a match in `carry_df`. The left join only stops Spark from broadcasting the hot rows.
        return (
            self._over_rows(self.pieces, split_keys, scans)
            .join(carry_df, split_keys, "left")
            .withColumns(
                {
                    name: scan.combine(col(name), col(carry_cols[name]))
                    for name, scan in scans.items()
                }
            )
            .drop(*carry_cols.values())
        )
