"""Running balance of SLA minutes, used to compute the published breach times.

Each business-hours interval in a clock's horizon debits its minutes from the target, and each pause credits back its
overlap with an interval. Credits are computed once per ticket and metric, in whole minutes, and duplicates are stored
as a count. A clock's ledger size is therefore bounded by the calendar, regardless of the number of status changes.

Computing breach times does not expand the full horizon. Only a clock's first two weeks and the weeks in which a pause
starts or ends are expanded into intervals. A run of consecutive weeks within one pause has no net effect, and a run
with no pauses is collapsed into a single debit.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    dense_rank,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    MINUTES_PER_WEEK,
    WEEK,
    from_seconds,
    to_seconds,
)
from deskmeter.operators.hot_keys import HotKeys
from deskmeter.operators.joins import salted_join
from deskmeter.operators.temporal import combine
from deskmeter.plans.calendars import get_wall_clock_hours
from deskmeter.plans.sla.clocks import CLOCK_KEY, TARGET_COLUMNS, get_clock_targets
from deskmeter.plans.sla.horizons import (
    clock_start_minute,
    explode_clock_weeks,
    minute_in_week,
    get_scheduled_clocks,
    explode_schedule_intervals,
    with_dst_transition_weeks,
    with_time_offset,
)
from deskmeter.plans.sla.pauses import (
    PAUSE_KEY,
    PAUSING_METRICS,
    build_metric_pauses,
    aggregate_pause_totals,
)
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, SLA_EVENTS
from deskmeter.workspace import materialize_as_table

# Join key between clocks and credits.
_WEEK_KEY = [*PAUSE_KEY, "week"]


def sla_time_left(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return every debit (`mult` 1) and credit (`mult` -1) for each clock, with the minutes remaining after it."""
    desk = open_helpdesk(spark, source)
    return (
        Ledger.of(desk, get_clock_targets(desk), run_dates.as_of(as_of))
        .entries()
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select(
            *CLOCK_KEY,
            "week_number",
            from_seconds(col("week") * WEEK).alias("start_of_week"),
            "start_minute",
            "end_minute",
            "mult",
            "counted_minutes",
            "time_left",
        )
    )


@dataclass(frozen=True)
class Ledger:
    """Scheduled clocks and their pauses, materialized as tables because several steps read a few columns of each."""

    desk: Helpdesk
    clocks: DataFrame
    pauses: DataFrame

    @classmethod
    def of(
        cls,
        desk: Helpdesk,
        targets: DataFrame,
        as_of: datetime,
        metrics: Sequence[str] | None = None,
    ) -> Ledger:
        """Build a ledger from the `get_clock_targets` rows with a usable schedule, optionally filtered to `metrics`."""
        pauses = build_metric_pauses(desk)
        if metrics is not None:
            targets = targets.where(col("metric").isin(*metrics))
            # If none of the metrics can pause, the list is empty and Spark skips the status scan entirely.
            pauses = pauses.where(
                col("metric").isin(
                    [metric for metric in metrics if metric in PAUSING_METRICS]
                )
            )
        pauses = materialize_as_table(pauses)
        return cls(
            desk,
            materialize_as_table(
                get_scheduled_clocks(
                    desk, targets, aggregate_pause_totals(pauses, as_of)
                )
            ),
            pauses,
        )

    def entries(self) -> DataFrame:
        """Return all distinct ledger entries, with their occurrence count (`copies`) and their clock's columns."""
        pause_first_week, _, _, resume_last_week = _pause_week_bounds()
        first_week = greatest(pause_first_week, "from_week")
        last_week = least(resume_last_week, "to_week")
        credits = self._credits(
            when(first_week <= last_week, sequence(first_week, last_week))
        )
        debits = explode_clock_weeks(self.desk, self.clocks).withColumns(
            {"mult": lit(1), "run_minutes": lit(0)}
        )
        return self._book(
            debits,
            explode_clock_weeks(self.desk, self._paused_clocks()).join(
                credits, _WEEK_KEY
            ),
        )

    def exhausted_clocks(self) -> DataFrame:
        """Return clocks whose balance reaches zero, with the earliest such time across their entries as `exhausted`.

        Most clocks take a fast path: they have no pauses or DST transitions, and start before their schedule's next
        local week. They only count down business hours, so their end time is looked up without expanding the ledger.
        """
        first_week = col("first_week")
        last_week = col("last_week")
        offset_clocks = with_dst_transition_weeks(
            self.desk,
            with_time_offset(self.desk, self.clocks.withColumn("week", first_week)),
        )
        offset_seconds = col("time_offset") * HOUR
        local_start = greatest(
            minute_in_week("started") * MINUTE + offset_seconds, lit(0)
        )
        has_dst_transition = exists(
            "switch_weeks", lambda week: (first_week < week) & (week <= last_week)
        )
        is_fast_path = (
            col("total_paused").isNull() & (local_start < WEEK) & ~has_dst_transition
        )
        fast_path = offset_clocks.where(is_fast_path)
        slow_path = offset_clocks.where(~is_fast_path).select(*self.clocks.columns)

        clock_columns = [*TARGET_COLUMNS, "schedule_id", "total_paused"]
        business_hours = get_wall_clock_hours(self.desk)
        fast_path = business_hours.open_before(fast_path, local_start, "spent")
        fast_path = business_hours.position_reaching(
            fast_path, col("spent") + col("target") * MINUTE, "local_end"
        )
        exhausted_entries = self._book(
            self.weeks_and_runs(slow_path), self._decisive_credits()
        ).where(col("time_left") <= 0)

        # A run exhausts the clock once it consumes the prior balance, or at its first opening time if none remained.
        prior_balance = col("time_left") + col("run_minutes")
        used_minutes = greatest(prior_balance, lit(1))
        run_end_seconds = (
            col("local_end") - offset_seconds + (prior_balance - used_minutes) * MINUTE
        )
        end_seconds = when(col("run_minutes") > 0, run_end_seconds).otherwise(
            (col("end_minute") + prior_balance) * MINUTE
        )
        return (
            business_hours.position_reaching(
                exhausted_entries, used_minutes * MINUTE, "local_end"
            )
            .groupBy(*clock_columns)
            .agg(F.min(col("week") * WEEK + end_seconds).alias("exhausted"))
            .union(
                fast_path.select(
                    *clock_columns,
                    col("week") * WEEK + col("local_end") - offset_seconds,
                )
            )
        )

    def weeks_and_runs(self, clocks: DataFrame) -> DataFrame:
        """Split each horizon into single weeks to expand into intervals and collapsed runs of `run_minutes`.

        A week to expand also gets a credit row (`mult` -1) if one pause fully covers it. A run has no pauses and a
        constant UTC offset. The size of the per-ticket week arrays is bounded by the calendar.
        """
        _, pause_last_week, resume_first_week, _ = _pause_week_bounds()
        pause_weeks = (
            self.pauses.withColumn("week", explode(_pause_boundary_weeks()))
            .groupBy(*PAUSE_KEY)
            .agg(
                collect_set("week").alias("edges"),
                collect_set(
                    when(
                        pause_last_week + 1 < resume_first_week,
                        array(pause_last_week, resume_first_week),
                    )
                ).alias("long_pauses"),
            )
        )
        week = col("week")
        first_week = col("first_week")
        horizon_end = col("last_week") + 1
        expanded_weeks = concat(
            array(first_week, first_week + 1), coalesce("edges", array())
        )
        split_points = concat(
            expanded_weeks,
            transform(expanded_weeks, lambda w: w + 1),
            "switch_weeks",
            array(horizon_end),
        )
        is_fully_paused = exists(
            "long_pauses", lambda pause: (pause[0] < week) & (week < pause[1])
        ).eqNullSafe(True)
        is_expanded = array_contains(expanded_weeks, week)
        multipliers = when(~is_fully_paused, lit([1])).when(is_expanded, lit([1, -1]))
        week_count = col("cuts")[col("position") + 1] - week
        segments = (
            with_dst_transition_weeks(
                self.desk,
                salted_join(
                    clocks, pause_weeks, PAUSE_KEY, self._busy_tickets(), "left"
                ),
            )
            .withColumn(
                "cuts",
                sort_array(
                    array_distinct(
                        F.filter(
                            split_points, lambda w: w.between(first_week, horizon_end)
                        )
                    )
                ),
            )
            # A non-outer explode would make Spark evaluate `cuts` twice more, just to check that it is non-empty.
            .select("*", posexplode_outer("cuts").alias("position", "week"))
            .where(week < horizon_end)
            .select(
                *clocks.columns,
                week,
                (week - first_week).alias("week_number"),
                when(is_expanded, 0)
                .otherwise(week_count * col("weekly_minutes"))
                .alias("run_minutes"),
                explode(multipliers).alias("mult"),
            )
        )
        return with_time_offset(self.desk, segments)

    def _busy_tickets(self) -> HotKeys:
        return self.desk.busy_tickets(HISTORY, SLA_EVENTS)

    def _paused_clocks(self) -> DataFrame:
        return self.clocks.where(col("total_paused").isNotNull())

    def _credits(self, pause_weeks: Column) -> DataFrame:
        """Return pause overlaps [start_minute, end_minute] with the intervals of `pause_weeks` within the horizon."""
        horizons = (
            self._paused_clocks()
            .groupBy(*PAUSE_KEY, "schedule_id", "time_zone", "standard_offset")
            .agg(
                F.min("first_week").alias("from_week"),
                F.max("last_week").alias("to_week"),
            )
        )
        pause = col("pause")
        resume = col("resume")
        week_start = col("week") * WEEK
        weeks = (
            salted_join(self.pauses, horizons, PAUSE_KEY, self._busy_tickets())
            .withColumns(
                {"pause": to_seconds("pause_time"), "resume": to_seconds("resume_time")}
            )
            .withColumn("week", explode(pause_weeks))
            .where(col("week").between(col("from_week"), col("to_week")))
        )
        # Repartition before expanding weeks into intervals; the aggregations all reuse this one shuffle.
        return (
            explode_schedule_intervals(
                self.desk, with_time_offset(self.desk, weeks).repartition(*_WEEK_KEY)
            )
            .where(
                (pause <= week_start + col("closes") * MINUTE)
                & (resume >= week_start + col("opens") * MINUTE)
            )
            .groupBy(
                *_WEEK_KEY,
                col("opens").alias("interval"),
                greatest("opens", minute_in_week("pause")).alias("start_minute"),
                least("closes", minute_in_week("resume")).alias("end_minute"),
            )
            .agg(count("*").alias("copies"))
        )

    def _decisive_credits(self) -> DataFrame:
        """Return clock weeks with their credits compacted per interval, preserving the earliest exhaustion time.

        Each later credit in an interval ends later and leaves a higher balance, so only the first one after the debit
        can give the earliest time and the rest can be summed. An interval that opened before the clock started counts
        its credits from the clock's start, so they are not compacted.
        """
        credits = self._credits(_pause_boundary_weeks())
        clocks = self._paused_clocks()
        hot_keys = self._busy_tickets()
        start = col("start_minute")
        end = col("end_minute")
        is_leading_credit = (
            dense_rank().over(Window.partitionBy(*_WEEK_KEY, "interval").orderBy(start))
            <= 2
        )
        compacted_credits = (
            credits.withColumn("kept", when(is_leading_credit, struct(start, end)))
            .groupBy(*_WEEK_KEY, "interval", "kept")
            .agg(
                F.min(start).alias("start_minute"),
                F.sum((end - start) * col("copies")).alias("minutes"),
            )
            .select(
                *_WEEK_KEY,
                "interval",
                start,
                (start + col("minutes")).alias("end_minute"),
            )
        )
        opened_before_start = col("interval") < minute_in_week("started")
        week = col("week")
        first_week = col("first_week")
        start_weeks = clocks.withColumn(
            "week", explode(sequence(first_week, floor((col("started") + DAY) / WEEK)))
        )
        in_horizon = week.between(first_week, col("last_week"))
        return combine(
            salted_join(start_weeks, credits, _WEEK_KEY, hot_keys).where(
                opened_before_start
            ),
            salted_join(clocks, compacted_credits, PAUSE_KEY, hot_keys).where(
                in_horizon & ~opened_before_start
            ),
        ).withColumn("week_number", week - first_week)

    def _book(self, weeks: DataFrame, credits: DataFrame) -> DataFrame:
        """Compute the running balance over `weeks` (including runs) and `credits`, in chronological order.

        Weeks are expanded into intervals only after the shuffle.
        """
        is_run = col("run_minutes") > 0
        start = col("start_minute")
        end = col("end_minute")
        ends_after_clock_start = (
            end + col("week_number") * MINUTES_PER_WEEK > clock_start_minute()
        )
        clock_window = Window.partitionBy(*CLOCK_KEY).orderBy(
            "week_number", start, "mult"
        )
        used_minutes = F.sum(col("counted_minutes") * col("mult") * col("copies")).over(
            clock_window
        )
        counted_minutes = when(is_run, col("run_minutes")).when(
            ends_after_clock_start, end - greatest(start, clock_start_minute())
        )
        entries = combine(
            weeks, credits.withColumns({"mult": lit(-1), "run_minutes": lit(0)})
        )
        return (
            explode_schedule_intervals(
                self.desk,
                entries.repartition(*CLOCK_KEY),
                only=col("interval").isNull() & ~is_run,
            )
            .withColumns(
                {
                    "mult": col("mult").cast("long"),
                    "copies": coalesce("copies", lit(1)),
                    "opens": coalesce("interval", "opens"),
                    "start_minute": coalesce(start, "opens"),
                    "end_minute": coalesce(end, "closes"),
                }
            )
            .withColumn("counted_minutes", counted_minutes.otherwise(0))
            .withColumn("time_left", col("target") - used_minutes)
        )


def _pause_week_bounds() -> tuple[Column, Column, Column, Column]:
    """Return the first and last week around `pause_time`, followed by the first and last week around `resume_time`.

    A UTC offset shifts a week's intervals by less than a day. The range around `pause_time` includes the first fully
    paused week, since no later fully paused week can give an earlier exhaustion time.
    """
    pause = to_seconds("pause_time")
    resume = to_seconds("resume_time")
    resume_last_week = floor((resume + DAY) / WEEK)
    pause_last_week = least(floor((pause + DAY) / WEEK) + 1, resume_last_week)
    return (
        floor((pause - DAY) / WEEK),
        pause_last_week,
        floor((resume - DAY) / WEEK),
        resume_last_week,
    )


def _pause_boundary_weeks() -> Column:
    pause_first_week, pause_last_week, resume_first_week, resume_last_week = (
        _pause_week_bounds()
    )
    return array_union(
        sequence(pause_first_week, pause_last_week),
        sequence(resume_first_week, resume_last_week),
    )
