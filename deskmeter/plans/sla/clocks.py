"""Start times and targets of SLA clocks.

A clock is one instance (`instance_id`) of one metric on one ticket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lead, struct, when

from deskmeter.operators.joins import broadcast_if_small
from deskmeter.operators.ranking import first_per_key
from deskmeter.operators.temporal import as_of_join
from deskmeter.plans.events import get_field_changes
from deskmeter.sources.catalog import publish
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, POLICIES, SLA_EVENTS
from deskmeter.vocabulary import FIRST_REPLY, NEXT_REPLY

CLOCK_KEY = ("ticket_id", "metric", "instance_id")
POLICY_KEY = ("sla_policy_id", "metric", "priority")
TARGET_COLUMNS = (
    "ticket_id",
    "metric",
    "business_hours",
    "instance_id",
    "sla_applied_at",
    "target",
    "sla_policy_id",
)


def sla_metric_by_ticket(spark: SparkSession, source: Source) -> DataFrame:
    """Publish `sla_metric_by_ticket`: each clock's start time and its target under the latest policy version."""
    return publish(
        get_clock_targets(open_helpdesk(spark, source)), "sla_metric_by_ticket"
    )


def sla_clock_starts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each clock's first event and the priority at that time. `target` is null if no policy row matches."""
    desk = open_helpdesk(spark, source)
    clock_starts = get_clock_starts(desk)
    return with_targets(desk, clock_starts, "left").select(
        *clock_starts.columns, "target", "business_hours"
    )


def sla_targets_as_applied(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the target in effect at each clock's start with the current one, to show how policy edits restate history."""
    desk = open_helpdesk(spark, source)
    version_window = Window.partitionBy(*POLICY_KEY).orderBy("sla_policy_updated_at")
    policy_versions = desk[POLICIES].select(
        struct(*POLICY_KEY).alias("version_of"),
        col("sla_policy_updated_at").alias("version_at"),
        lead("sla_policy_updated_at").over(version_window).alias("replaced_at"),
        col("target").alias("applied_target"),
        col("business_hours").alias("applied_business_hours"),
    )
    is_effective = (
        (struct(*POLICY_KEY) == col("version_of"))
        & (col("version_at") <= col("sla_applied_at"))
        & (col("replaced_at").isNull() | (col("sla_applied_at") < col("replaced_at")))
    )
    is_restated = (col("applied_target") != col("target")) | (
        col("applied_business_hours").eqNullSafe(True)
        != col("business_hours").eqNullSafe(True)
    )
    return (
        with_targets(desk, get_clock_starts(desk))
        .join(
            broadcast_if_small(policy_versions, desk.max_rows(POLICIES)),
            is_effective,
            "left",
        )
        .select(
            *CLOCK_KEY,
            "sla_policy_id",
            "priority",
            col("target").alias("current_target"),
            "version_at",
            "applied_target",
            "applied_business_hours",
            when(col("version_at").isNotNull(), is_restated).alias("restated"),
        )
    )


def get_clock_targets(desk: Helpdesk) -> DataFrame:
    """Return `TARGET_COLUMNS` for each clock whose policy has a target for the ticket's priority at clock start."""
    return with_targets(desk, get_clock_starts(desk)).select(*TARGET_COLUMNS)


def get_clock_starts(
    desk: Helpdesk, metrics: Sequence[str] | None = None, fields: Sequence[str] = ()
) -> DataFrame:
    """Return each clock with the time and policy of its first event and the ticket's `priority` as of that time.

    If given, `metrics` filters the clocks. Additional `fields` are looked up in the same as-of join as the priority.
    """
    events = desk[SLA_EVENTS].select(
        *CLOCK_KEY, col("time").alias("sla_applied_at"), "sla_policy_id"
    )
    if metrics is not None:
        events = events.where(clock_metric().isin(*metrics))
    field_changes = get_field_changes(desk[HISTORY], "priority", *fields)
    # Joining all events before selecting the first per clock lets both steps share one shuffle by ticket.
    enriched_events = as_of_join(
        events,
        col("sla_applied_at"),
        field_changes,
        desk.busy_tickets(HISTORY, SLA_EVENTS),
    )
    first_events = first_per_key(
        enriched_events, CLOCK_KEY, ["sla_applied_at", asc_nulls_last("sla_policy_id")]
    )
    return first_events.withColumn("metric", clock_metric())


def clock_metric() -> Column:
    """Map an event's metric to its name in SLA policies, splitting `reply_time` into first reply and next reply."""
    is_reply = col("metric") == "reply_time"
    instance_id = col("instance_id")
    return (
        when(is_reply & (instance_id == 1), FIRST_REPLY)
        .when(is_reply & (instance_id > 1), NEXT_REPLY)
        .otherwise(col("metric"))
    )


def with_targets(
    desk: Helpdesk, clock_starts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `target` and `business_hours` from the latest policy version, even if it postdates the clock's start."""

    def get_latest_targets() -> DataFrame:
        updated_at_col = "sla_policy_updated_at"
        return first_per_key(desk[POLICIES], POLICY_KEY, [desc(updated_at_col)]).drop(
            updated_at_col
        )

    targets = desk.lookup(
        "newest targets", [POLICIES], desk.max_rows(POLICIES), get_latest_targets
    )
    return clock_starts.join(targets, list(POLICY_KEY), how)
