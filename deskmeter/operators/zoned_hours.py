"""Opening hours in local time, with daylight saving time (DST) transitions applied at their exact instant.

Time is split into periods (`eras`) in which a schedule's UTC offset is constant. Within a period, the cumulative open
seconds since the epoch are the `WeeklyHours` value at local time plus a correction that keeps the total continuous
across transitions. The total is non-decreasing, so durations are computed by subtraction and deadlines by inversion.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct

from deskmeter.functions.times import HOUR, to_seconds
from deskmeter.operators.joins import broadcast_if_small
from deskmeter.operators.weekly_hours import WeeklyHours
from deskmeter.workspace import materialize

# Sentinel larger than the number of seconds between the epoch and any timestamp.
_UNBOUNDED_SECONDS = 1 << 40


@dataclass(frozen=True)
class ZonedHours:
    """The local opening hours of all schedules with a known time zone. Instants are `to_seconds` values."""

    weekly: WeeklyHours
    eras: DataFrame

    @classmethod
    def of(
        cls, weekly: WeeklyHours, schedules_df: DataFrame, daylight_df: DataFrame
    ) -> ZonedHours:
        """Build from weekly hours in local seconds, (schedule_id, time_zone, standard_offset) rows and DST periods."""
        standard_offset = col("standard_offset") * HOUR
        dst_offset = col("daylight_offset") * HOUR

        def build_transition(
            at: Column, old_offset: Column, new_offset: Column
        ) -> Column:
            return struct(
                at.alias("_from"),
                old_offset.alias("before"),
                new_offset.alias("_offset"),
            )

        transitions = array(
            build_transition(
                lit(-_UNBOUNDED_SECONDS), standard_offset, standard_offset
            ),
            build_transition(to_seconds("daylight_start"), standard_offset, dst_offset),
            build_transition(to_seconds("daylight_end"), dst_offset, standard_offset),
        )
        transitions_df = (
            schedules_df.join(daylight_df, "time_zone", "left")
            .select(
                "schedule_id",
                standard_offset.alias("_standard_offset"),
                inline(transitions),
            )
            .where(col("_from").isNotNull())
            .distinct()
        )
        transitions_df = weekly.open_before(
            transitions_df, col("_from") + col("before"), "old_reading"
        )
        transitions_df = weekly.open_before(
            transitions_df, col("_from") + col("_offset"), "new_reading"
        )
        window = Window.partitionBy("schedule_id").orderBy("_from")
        periods_df = materialize(
            transitions_df.withColumn(
                "_correction",
                F.sum(col("old_reading") - col("new_reading")).over(window),
            )
            .withColumn("_open_from", col("new_reading") + col("_correction"))
            .withColumn(
                "_until", lead("_from", default=_UNBOUNDED_SECONDS).over(window)
            )
            .withColumn(
                "_open_until",
                lead("_open_from", default=_UNBOUNDED_SECONDS).over(window),
            )
            .withColumnRenamed("schedule_id", "_era_schedule")
            .drop("before", "old_reading", "new_reading")
        )
        return cls(weekly, broadcast_if_small(periods_df, periods_df.count()))

    def local_time(
        self, df: DataFrame, at: Column, output_col: str, daylight_saving: bool = True
    ) -> DataFrame:
        """Add the schedule's wall-clock time at `at`; null for an unknown schedule or time zone."""
        offset = col("_offset" if daylight_saving else "_standard_offset")
        return (
            self._in_era(df, at, output_col)
            .withColumn(output_col, col(output_col) + offset)
            .drop(*self.eras.columns)
        )

    def open_before(self, df: DataFrame, at: Column, output_col: str) -> DataFrame:
        """Add the cumulative open seconds from the epoch to `at`; null for an unknown schedule or time zone."""
        local_df = self.weekly.open_before(
            self._in_era(df, at, output_col),
            col(output_col) + col("_offset"),
            output_col,
        )
        return local_df.withColumn(
            output_col, col(output_col) + col("_correction")
        ).drop(*self.eras.columns)

    def instant_reaching(
        self, df: DataFrame, target: Column, output_col: str
    ) -> DataFrame:
        """Add the earliest instant at which the cumulative open time (`open_before`) reaches `target`."""
        joined_df = self._join_eras(
            df, (target > col("_open_from")) & (target <= col("_open_until"))
        )
        local_df = self.weekly.position_reaching(
            joined_df, target - col("_correction"), output_col
        )
        return local_df.withColumn(output_col, col(output_col) - col("_offset")).drop(
            *self.eras.columns
        )

    def _in_era(self, df: DataFrame, at: Column, output_col: str) -> DataFrame:
        is_in_period = (col(output_col) >= col("_from")) & (
            col(output_col) < col("_until")
        )
        return self._join_eras(df.withColumn(output_col, at), is_in_period)

    def _join_eras(self, df: DataFrame, condition: Column) -> DataFrame:
        return df.join(
            self.eras, (col("schedule_id") == col("_era_schedule")) & condition, "left"
        )
