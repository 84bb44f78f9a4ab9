"""Business time calculations for opening hours that repeat weekly.

The cumulative open time at a position is `whole weeks * weekly total + open time so far this week`, and the open
time in a span is the difference between the cumulative values at its endpoints. A span therefore costs two lookups
regardless of its length.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from deskmeter.functions.times import MINUTES_PER_WEEK
from deskmeter.operators.joins import broadcast_if_small


@dataclass(frozen=True)
class WeeklyHours:
    """A lookup of the opening hours of all schedules, joined to input rows on `schedule_id`.

    Positions are offsets from a Sunday 00:00, in the same unit as `week`. The lookup has one row per opening interval,
    which matches positions in the range (previous closing time, closing time].
    """

    lookup: DataFrame
    week: int

    @classmethod
    def of(
        cls, intervals_df: DataFrame, week_length: int, max_rows: int
    ) -> WeeklyHours:
        """Index at most `max_rows` non-overlapping (schedule_id, opens, closes) intervals within 0..week_length.

        If there is a `coverage` column, as produced by `build_coverage_intervals`, each interval is weighted by it.
        """
        open_time = (col("_closes") - col("_opens")) * col("_coverage")
        schedule_window = Window.partitionBy("_schedule")
        ordered_window = schedule_window.orderBy("_opens", "_closes")
        # Positions after the week's last closing time match the first interval of the next week.
        two_weeks_df = intervals_df.withColumn(
            "shift", explode(array(lit(0), lit(week_length)))
        ).select(
            col("schedule_id").alias("_schedule"),
            (col("opens") + col("shift")).alias("_opens"),
            (col("closes") + col("shift")).alias("_closes"),
            (col("coverage") if "coverage" in intervals_df.columns else lit(1)).alias(
                "_coverage"
            ),
        )
        lookup_df = two_weeks_df.withColumns(
            {
                "_closed_since": lag("_closes", default=-1).over(ordered_window),
                "_open_before": F.sum(open_time).over(ordered_window) - open_time,
                "_weekly": (F.sum(open_time).over(schedule_window) / 2).cast("long"),
            }
        ).where(col("_closed_since") < week_length)
        return cls(broadcast_if_small(lookup_df, 2 * max_rows), week_length)

    def open_before(
        self, df: DataFrame, position: Column, output_col: str
    ) -> DataFrame:
        """Add the cumulative open time from position 0 to `position`; null for an unknown schedule."""
        position_df = df.withColumns(
            {output_col: position, "_in_week": pmod(position, lit(self.week))}
        )
        total = floor(col(output_col) / self.week) * col(
            "_weekly"
        ) + _open_time_in_week(col("_in_week"))
        return self._look_up(
            position_df, _covers_position(col("_in_week")), {output_col: total}
        ).drop("_in_week")

    def is_open(self, df: DataFrame, position: Column, output_col: str) -> DataFrame:
        """Add a flag for whether `position` is in any [opens, closes) interval; null for an unknown schedule."""
        next_position = pmod(position, lit(self.week)) + 1
        return self._look_up(
            df,
            _covers_position(next_position),
            {output_col: next_position > col("_opens")},
        )

    def position_reaching(
        self, df: DataFrame, target: Column, output_col: str
    ) -> DataFrame:
        """Add the earliest position at which the cumulative open time (`open_before`) reaches `target`."""
        target_in_week = pmod(target - 1, col("_weekly")) + 1
        interval_offset = ceil(
            (target_in_week - col("_open_before")) / col("_coverage")
        )
        is_in_interval = (interval_offset > 0) & (
            interval_offset <= col("_closes") - col("_opens")
        )
        position = (
            floor((target - 1) / col("_weekly")) * self.week
            + col("_opens")
            + interval_offset
        )
        return self._look_up(df, is_in_interval, {output_col: position})

    def measure(
        self, df: DataFrame, start: Column, lengths: Mapping[str, Column]
    ) -> DataFrame:
        """Add the open time within [start, start + length] for each entry of `lengths`; `start` must be in 0..week.

        The result is 0 if the span only touches the boundary of an opening interval, and null if it is disjoint from
        all of them.
        """
        start_cols = {
            "_spent": _open_time_in_week(col("_start")),
            "_next_opening": col("_opens"),
        }
        df = self._look_up(
            df.withColumn("_start", start), _covers_position(col("_start")), start_cols
        )
        for output_col, length in lengths.items():
            end = col("_start") + length
            open_time = when(
                end >= col("_next_opening"), col(output_col) - col("_spent")
            )
            df = self.open_before(df, end, output_col).withColumn(output_col, open_time)
        return df.drop("_start", *start_cols)

    def _look_up(
        self, df: DataFrame, condition: Column, columns: dict[str, Column]
    ) -> DataFrame:
        join_condition = (col("schedule_id") == col("_schedule")) & condition
        return (
            df.join(self.lookup, join_condition, "left")
            .withColumns(columns)
            .drop(*self.lookup.columns)
        )


def _covers_position(position: Column) -> Column:
    return (position > col("_closed_since")) & (position <= col("_closes"))


def _open_time_in_week(position: Column) -> Column:
    return col("_open_before") + greatest(position - col("_opens"), lit(0)) * col(
        "_coverage"
    )


def build_coverage_intervals(shifts_df: DataFrame) -> DataFrame:
    """Convert (schedule_id, opens, closes) shifts into non-overlapping intervals using a sweep line.

    There are at most twice as many intervals as shifts, and `coverage` is the number of shifts active in each.
    Zero-length shifts that touch no other shift are kept.
    """
    endpoints = (
        struct(col(name).alias("opens"), lit(delta).alias("by"))
        for name, delta in (("opens", 1), ("closes", -1))
    )
    window = Window.partitionBy("schedule_id").orderBy("opens")
    is_covered = col("coverage") > 0
    return (
        shifts_df.select("schedule_id", inline(array(*endpoints)))
        .groupBy("schedule_id", "opens")
        .agg(F.sum("by").alias("change"))
        .withColumns(
            {
                "coverage": F.sum("change").over(window),
                "closes": lead("opens").over(window),
            }
        )
        .where(is_covered | (col("change") == 0))
        .select(
            "schedule_id",
            "opens",
            when(is_covered, col("closes")).otherwise(col("opens")).alias("closes"),
            greatest("coverage", lit(1)).alias("coverage"),
        )
    )


def split_by_week(df: DataFrame, start: Column, length: Column) -> DataFrame:
    """Split spans, given in minutes, at week boundaries into non-empty parts (week_number, part_start, part_end).

    Use this for per-week results; totals are cheaper with `WeeklyHours.measure`.
    """
    week_start = col("week_number") * MINUTES_PER_WEEK
    week_numbers = sequence(
        floor(start / MINUTES_PER_WEEK), floor((start + length - 1) / MINUTES_PER_WEEK)
    )
    return (
        df.where(length > 0)
        .withColumn("week_number", explode(week_numbers))
        .withColumns(
            {
                "part_start": greatest(start - week_start, lit(0)),
                "part_end": least(start + length - week_start, lit(MINUTES_PER_WEEK)),
            }
        )
    )
