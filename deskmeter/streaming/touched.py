"""Read the rows for a batch's tickets from stored tables without a full table scan."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lit, spark_partition_id

from deskmeter.operators.joins import lookup_join
from deskmeter.sources.stored import KeyedTable
from deskmeter.workspace import materialize_and_count

# Maximum number of ID ranges in the pushdown filter. Ranges are split at the widest gaps, because small gaps rarely
# let Parquet skip a page.
_MAX_RANGES = 2048
_SMALL_GAP_THRESHOLD = 16


@dataclass(frozen=True)
class AffectedTickets:
    """Distinct ticket `ids`, their `count`, and an ID range predicate (`around`) for Parquet filter pushdown."""

    ids: DataFrame
    count: int
    around: Column

    @classmethod
    def of(cls, df: DataFrame) -> AffectedTickets:
        """Build an instance from the distinct ticket IDs in `df`."""
        ticket_id = col("ticket_id")
        ids, count = materialize_and_count(df.select(ticket_id).distinct())
        if not count:
            return cls(ids, 0, lit(False))
        if count > _MAX_RANGES:
            bounds = [
                ids.agg(F.min(ticket_id), F.max(ticket_id)).first(),
                *_find_widest_gaps(ids),
            ]
        else:
            sorted_ids = sorted(value for (value,) in ids.collect())
            bounds = [
                (sorted_ids[0], sorted_ids[-1]),
                *(
                    (a, b)
                    for a, b in pairwise(sorted_ids)
                    if b - a > _SMALL_GAP_THRESHOLD
                ),
            ]
        return cls(
            ids,
            count,
            expr(
                _build_range_predicate(
                    list(batched(sorted(chain.from_iterable(bounds)), 2))
                )
            ),
        )

    def rows_in(self, table: KeyedTable) -> DataFrame:
        """Read these tickets' rows from a table sorted by ticket ID."""
        return lookup_join(
            table.read(self.around), self.ids, "ticket_id", self.count, "left_semi"
        )

    def added_to(self, table: KeyedTable, df: DataFrame) -> DataFrame:
        """Union `df` with these tickets' rows in `table`, if the table exists."""
        return (
            df.unionByName(self.rows_in(table).select(*df.columns))
            if table.exists
            else df
        )

    def merge_into(self, table: KeyedTable, updates_df: DataFrame) -> DataFrame:
        """Upsert `updates_df` into `table` and return all rows for these tickets. Only existing rows need a lookup."""
        existing_df = self.rows_in(table) if table.exists else None
        table.merge(updates_df)
        merged_df = table.last_written()
        return (
            merged_df
            if existing_df is None
            else merged_df.unionByName(
                existing_df.join(merged_df, table.key, "left_anti")
            )
        )


def _find_widest_gaps(ids: DataFrame) -> list[Row]:
    """Return the pairs of adjacent IDs with the widest gaps. Only gaps within a range partition are considered."""
    ticket_id = col("ticket_id")
    partitioned_df = ids.repartitionByRange(ticket_id).withColumn(
        "stretch", spark_partition_id()
    )
    gaps_df = partitioned_df.select(
        lag(ticket_id)
        .over(Window.partitionBy("stretch").orderBy(ticket_id))
        .alias("before"),
        ticket_id,
    )
    gap_size = ticket_id.cast("double") - col("before")
    return (
        gaps_df.where(gap_size > _SMALL_GAP_THRESHOLD)
        .orderBy(gap_size.desc())
        .take(_MAX_RANGES - 1)
    )


def _build_range_predicate(ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate nested as a binary search, so each row is checked against only a few sorted ranges."""
    bounds_sql = f"ticket_id >= {ranges[0][0]} AND ticket_id <= {ranges[-1][1]}"
    mid = len(ranges) // 2
    return (
        f"{bounds_sql} AND ({_build_range_predicate(ranges[:mid])} OR {_build_range_predicate(ranges[mid:])})"
        if mid
        else bounds_sql
    )
