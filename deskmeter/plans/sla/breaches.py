"""Published breach times for SLA clocks, and an audit of the clocks that have none."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from deskmeter.dates import run_dates
from deskmeter.functions.times import from_seconds, add_minutes
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.joins import salted_join
from deskmeter.plans.events import get_first_schedules
from deskmeter.plans.sla.clocks import (
    CLOCK_KEY,
    TARGET_COLUMNS,
    get_clock_starts,
    get_clock_targets,
    with_targets,
)
from deskmeter.plans.sla.horizons import build_schedule_profiles
from deskmeter.plans.sla.ledger import Ledger
from deskmeter.plans.sla.pauses import PAUSE_KEY
from deskmeter.sources.catalog import publish
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import SLA_EVENTS
from deskmeter.vocabulary import AGENT_WORK
from deskmeter.workspace import materialize


def sla_breach_times(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return one breach time per clock, accounting for business hours, DST and the pauses of its own metric."""
    return compute_breach_times(open_helpdesk(spark, source), run_dates.as_of(as_of))


def sla_response_time_targets(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Breach times as existing dashboards expect them, published under this name after `sla_metric_by_ticket`.

    Pause totals are matched by ticket alone, so a ticket with pauses in two metrics lists each of its clocks twice.
    New work should use `sla_breach_times`.
    """
    desk = open_helpdesk(spark, source)
    targets = publish(get_clock_targets(desk), "sla_metric_by_ticket")
    return publish(
        compute_response_time_targets(desk, targets, run_dates.as_of(as_of)),
        "sla_response_time_targets",
    )


def sla_dropped_clocks(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the clocks excluded from `sla_breach_times`, each with the first applicable `drop_reason`."""
    desk = open_helpdesk(spark, source)
    clocks = materialize(with_targets(desk, get_clock_starts(desk), "left"))
    ledger = Ledger.of(
        desk,
        clocks.where(col("target").isNotNull()).select(*TARGET_COLUMNS),
        run_dates.as_of(as_of),
    )
    drop_reason = (
        when(col("priority").isNull(), "no_priority")
        .when(col("target").isNull(), "no_target")
        .when(col("schedule_id").isNull(), "no_assignment")
        .when(col("time_zone").isNull(), "unknown_schedule")
        .when(col("standard_offset").isNull(), "unknown_zone")
        .otherwise("not_reached")
    )
    dropped_clocks = clocks.join(
        ledger.exhausted_clocks(), list(CLOCK_KEY), "left_anti"
    )
    return (
        salted_join(
            dropped_clocks,
            get_first_schedules(desk),
            ["ticket_id"],
            desk.busy_tickets(SLA_EVENTS),
            "left",
        )
        .join(build_schedule_profiles(desk), "schedule_id", "left")
        .select(
            *CLOCK_KEY,
            "sla_applied_at",
            "sla_policy_id",
            drop_reason.alias("drop_reason"),
        )
    )


def compute_breach_times(
    desk: Helpdesk, as_of: datetime, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Compute the `sla_breach_times` rows, optionally filtered to `metrics`."""
    return with_breach_time(
        Ledger.of(desk, get_clock_targets(desk), as_of, metrics).exhausted_clocks()
    )


def compute_response_time_targets(
    desk: Helpdesk, targets: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the `sla_response_time_targets` rows from the output of `get_clock_targets`."""
    ledger = Ledger.of(desk, targets, as_of)
    pause_totals = (
        ledger.clocks.select(*PAUSE_KEY, "total_paused")
        .dropna()
        .distinct()
        .drop("metric")
    )
    clocks = ledger.exhausted_clocks().drop("total_paused")
    return with_breach_time(
        salted_join(
            clocks, pause_totals, ["ticket_id"], desk.busy_tickets(SLA_EVENTS), "left"
        )
    )


def with_breach_time(clocks: DataFrame) -> DataFrame:
    """Add `breach_time` and select the published columns.

    Business-hours clocks use the ledger's `exhausted` time. Calendar clocks ignore it and add the target to their start
    time; of those, only agent work time is extended by its pauses.
    """
    allowed_minutes = col("target") + coalesce_zero(
        when(col("metric") == AGENT_WORK, col("total_paused"))
    )
    breach_time = when(col("business_hours"), from_seconds(col("exhausted"))).otherwise(
        add_minutes("sla_applied_at", allowed_minutes)
    )
    return clocks.select(
        *CLOCK_KEY,
        "sla_policy_id",
        "schedule_id",
        col("sla_applied_at").alias("sla_start_time"),
        breach_time.alias("breach_time"),
        "target",
    )
