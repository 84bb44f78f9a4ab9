"""Reports for reviewing SLA targets: priority changes on running clocks and percentile-based target calibration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, greatest, lit, struct, when

from deskmeter.dates import run_dates
from deskmeter.functions.times import MINUTE, timestamp_literal
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.ranking import exact_percentiles
from deskmeter.operators.temporal import overlap_join, build_versions, change_entry
from deskmeter.operators.timeline import following, previous, materialize_if_skewed
from deskmeter.plans.events import build_field_timeline
from deskmeter.plans.sla.clocks import CLOCK_KEY, POLICY_KEY, with_targets
from deskmeter.plans.sla.due_times import with_elapsed_seconds
from deskmeter.plans.sla.outcomes import get_clocks_with_fulfilment
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, SLA_EVENTS
from deskmeter.vocabulary import END_OF_TIME
from deskmeter.workspace import materialize


def sla_priority_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return every priority change between a clock's start and its fulfilment, with the new priority's target."""
    desk = open_helpdesk(spark, source)
    clocks = get_clocks_with_fulfilment(desk).withColumn(
        "ends_at", coalesce("fulfilled_at", timestamp_literal(END_OF_TIME))
    )
    hot_keys = desk.busy_tickets(HISTORY, SLA_EVENTS)
    clocks = materialize_if_skewed(clocks.drop("priority", "business_hours"), hot_keys)
    changes = materialize(
        build_versions(
            materialize_if_skewed(_get_priority_changes(desk), hot_keys),
            ["ticket_id"],
            "change",
            hot_keys,
        )
    )
    clock_changes = (
        overlap_join(clocks, "sla_applied_at", "ends_at", changes, hot_keys)
        .where(col("valid_from") > col("sla_applied_at"))
        .withColumn("priority", col("change.new"))
        .withColumnRenamed("target", "first_target")
    )
    return with_targets(desk, clock_changes, "left").select(
        *CLOCK_KEY,
        col("valid_from").alias("changed_at"),
        "sla_policy_id",
        "sla_applied_at",
        col("first_target").alias("target"),
        col("change.old").alias("old_priority"),
        col("change.new").alias("new_priority"),
        col("target").alias("new_target"),
        col("business_hours").alias("new_business_hours"),
        col("fulfilled_at").isNull().alias("still_running"),
    )


def sla_target_calibration(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the targets that 80% and 95% of evaluated clocks would have met, per policy, metric and priority.

    Elapsed time excludes pauses and non-business hours, and ends at fulfilment, or at `as_of` if unfulfilled. A clock
    is evaluated once it is fulfilled or exceeds its target, unless it uses business hours and has no usable schedule.
    """
    desk = open_helpdesk(spark, source)
    end_time = coalesce("fulfilled_at", timestamp_literal(run_dates.as_of(as_of)))
    elapsed_minutes = greatest(ceil(col("used_seconds") / MINUTE), lit(1))
    is_evaluated = col("used_seconds").isNotNull() & (
        col("fulfilled_at").isNotNull() | (elapsed_minutes > col("target"))
    )
    histogram = materialize(
        with_elapsed_seconds(desk, get_clocks_with_fulfilment(desk), end_time)
        .groupBy(
            *POLICY_KEY, "target", when(is_evaluated, elapsed_minutes).alias("value")
        )
        .count()
    )
    value = col("value")
    counts = histogram.groupBy(*POLICY_KEY, "target").agg(
        F.sum("count").alias("clock_count"),
        coalesce_zero(F.sum(when(value.isNotNull(), col("count")))).alias(
            "judged_count"
        ),
        coalesce_zero(F.sum(when(value <= col("target"), col("count")))).alias(
            "met_count"
        ),
    )
    percentiles = exact_percentiles(
        histogram.where(value.isNotNull()),
        POLICY_KEY,
        {"target_80": 80, "target_95": 95},
    )
    return counts.join(percentiles.drop("size", "mean"), list(POLICY_KEY), "left")


def _get_priority_changes(desk: Helpdesk) -> DataFrame:
    """Return a (ticket_id, at, change) row per priority change, after deduplicating to the last write per second."""
    priority = col("priority")
    return (
        build_field_timeline(desk, "priority")
        .scan(next_at=following(col("at")))
        .where(~col("next_at").eqNullSafe(col("at")))
        .scan(before=previous(change_entry(priority)))
        .rows()
        .where(col("before").isNotNull() & ~priority.eqNullSafe(col("before.value")))
        .select(
            "ticket_id",
            "at",
            struct(col("before.value").alias("old"), priority.alias("new")).alias(
                "change"
            ),
        )
    )
