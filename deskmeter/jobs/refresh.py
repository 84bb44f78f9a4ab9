"""Incremental refresh of stored metrics and SLA targets, recomputing only the tickets that may have changed.

Each affected ticket is recomputed from all of its rows, so late-arriving rows may fall anywhere in its history and
replaying a batch is idempotent.
"""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, when, xxhash64

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal
from deskmeter.operators.differences import compare_versions
from deskmeter.operators.joins import broadcast_if_small, semi_join
from deskmeter.plans.events import get_staff_ids, get_status_writes, select_tickets
from deskmeter.plans.metrics.durations import minute_columns
from deskmeter.plans.metrics.rollup import METRIC_COLUMNS, ticket_metrics
from deskmeter.plans.sla.clocks import CLOCK_KEY, TARGET_COLUMNS, get_clock_targets
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import (
    ASSIGNMENTS,
    COMMENTS,
    HISTORY,
    POLICIES,
    SCHEDULES,
    SLA_EVENTS,
    TICKETS,
)
from deskmeter.sources.stored import KeyedTable
from deskmeter.vocabulary import UNSOLVED_STATUSES, ScheduleMode
from deskmeter.workspace import materialize, materialize_as_table, new_checkpoint_path


def ticket_metrics_refresh(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    as_of: datetime | None = None,
    first_sync: datetime | None = None,
) -> DataFrame:
    """Refresh the stored multi-schedule ticket metrics up to `as_of` and return them with each row's `change_type`.

    An empty store is first bootstrapped with a snapshot of the metrics as of `first_sync`.
    """
    as_of = run_dates.as_of(as_of)
    first_sync = run_dates.get("first_sync", first_sync, as_of)
    helpdesk = open_helpdesk(spark, source)
    table = KeyedTable(
        spark,
        f"{store or new_checkpoint_path(spark, 'refresh')}/ticket_metrics",
        ["ticket_id"],
    )
    lookup_checksum = _compute_lookup_checksum(helpdesk)
    if not table.exists:
        initial_df = _compute_metrics_with_state(
            helpdesk.known_before(first_sync), first_sync
        )
        inserts_df = initial_df.withColumns(
            {"change_type": lit("insert"), "changed_at": timestamp_literal(first_sync)}
        )
        table.replace(
            inserts_df, covers=first_sync.isoformat(), lookups=lookup_checksum
        )

    stored_df = table.read()
    watermark = datetime.fromisoformat(table.marks["covers"])
    if lookup_checksum == table.marks["lookups"]:
        stale_ids = _find_stale_tickets(helpdesk, stored_df, watermark)
        helpdesk = helpdesk.only_tickets(stale_ids).materialized(HISTORY)
        stored_df = stored_df.join(stale_ids, "ticket_id", "left_semi")

    changes_df = materialize(
        compare_versions(
            stored_df,
            _compute_metrics_with_state(helpdesk, as_of),
            table.key,
            METRIC_COLUMNS,
        )
    )
    is_unchanged = col("change_type") == "keep"
    is_deleted = col("change_type") == "delete"
    upserts_df = changes_df.where(~is_deleted).select(
        "new.*",
        when(is_unchanged, col("old.change_type"))
        .otherwise(col("change_type"))
        .alias("change_type"),
        when(is_unchanged, col("old.changed_at"))
        .otherwise(timestamp_literal(as_of))
        .alias("changed_at"),
    )
    table.merge(
        upserts_df,
        changes_df.where(is_deleted),
        covers=as_of.isoformat(),
        lookups=lookup_checksum,
    )
    latest_change = when(
        col("changed_at") == timestamp_literal(as_of), col("change_type")
    ).otherwise("keep")
    return table.read().select(
        "ticket_id", *METRIC_COLUMNS, latest_change.alias("change_type")
    )


def sla_targets_refresh(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    as_of: datetime | None = None,
    first_sync: datetime | None = None,
) -> DataFrame:
    """Merge new events, priorities and policy updates into the stored SLA clock targets and return this run's changes.

    An empty store is first bootstrapped with a snapshot of the targets as of `first_sync`. `as_of` becomes the
    watermark: the next run processes the rows that arrived at or after it.
    """
    as_of = run_dates.as_of(as_of)
    first_sync = run_dates.get("first_sync", first_sync, as_of)
    helpdesk = open_helpdesk(spark, source)
    table = KeyedTable(
        spark,
        f"{store or new_checkpoint_path(spark, 'refresh')}/sla_metric_by_ticket",
        CLOCK_KEY,
    )
    if not table.exists:
        table.replace(
            get_clock_targets(helpdesk.known_before(first_sync)),
            covers=first_sync.isoformat(),
        )

    watermark = datetime.fromisoformat(table.marks["covers"])
    updated_policies = broadcast_if_small(
        helpdesk.arrived_since(POLICIES, watermark), helpdesk.max_rows(POLICIES)
    )
    affected_ids = _collect_distinct_ticket_ids(
        [
            helpdesk.arrived_since(SLA_EVENTS, watermark),
            helpdesk.arrived_since(HISTORY, watermark).where(
                col("field_name") == "priority"
            ),
            helpdesk[SLA_EVENTS].join(updated_policies, "sla_policy_id", "left_semi"),
        ]
    )
    return _merge_sla_targets(
        table, helpdesk, affected_ids, covers=as_of.isoformat()
    ).select(
        *CLOCK_KEY,
        "change_type",
        col("old.target").alias("old_target"),
        col("old.sla_applied_at").alias("old_applied_at"),
        col("new.target").alias("new_target"),
        col("new.sla_applied_at").alias("new_applied_at"),
    )


def _merge_sla_targets(
    table: KeyedTable, helpdesk: Helpdesk, affected_ids: DataFrame, **metadata: str
) -> DataFrame:
    """Recompute the SLA clocks of the tickets in `affected_ids`, merge the changes into `table`, and return them."""
    recomputed_df = get_clock_targets(helpdesk.only_tickets(affected_ids))
    stored_df = semi_join(table.read(), affected_ids, helpdesk.busy_tickets(SLA_EVENTS))
    diff_df = compare_versions(stored_df, recomputed_df, CLOCK_KEY, TARGET_COLUMNS)
    changes_df = materialize(diff_df.where(col("change_type") != "keep"))
    is_deleted = col("change_type") == "delete"
    table.merge(
        changes_df.where(~is_deleted).select("new.*"),
        changes_df.where(is_deleted),
        **metadata,
    )
    return changes_df


def _collect_distinct_ticket_ids(dfs: Iterable[DataFrame]) -> DataFrame:
    """Return the distinct ticket IDs in `dfs`, materialized so that Spark has size statistics for broadcast joins."""
    return materialize_as_table(
        reduce(DataFrame.union, (df.select("ticket_id") for df in dfs)).distinct()
    )


def _find_stale_tickets(
    helpdesk: Helpdesk, stored_df: DataFrame, watermark: datetime
) -> DataFrame:
    incremental_dfs = [
        helpdesk.arrived_since(name, watermark)
        for name in (HISTORY, COMMENTS, ASSIGNMENTS)
    ]
    created_df = helpdesk.arrived_since(TICKETS, watermark).withColumnRenamed(
        "id", "ticket_id"
    )
    deleted_df = stored_df.join(select_tickets(helpdesk), "ticket_id", "left_anti")
    return _collect_distinct_ticket_ids(
        [*incremental_dfs, created_df, deleted_df, stored_df.where("changes_with_time")]
    )


def _compute_metrics_with_state(helpdesk: Helpdesk, as_of: datetime) -> DataFrame:
    """Compute ticket metrics with a `changes_with_time` flag for tickets whose metrics can change without new data.

    These are tickets that are still waiting, or whose status intervals have not yet overlapped business hours.
    """
    unsolved_df = (
        get_status_writes(helpdesk[HISTORY], *UNSOLVED_STATUSES)
        .groupBy("ticket_id")
        .agg(F.max("at").alias("unsolved_at"))
    )
    may_be_waiting = col("unsolved_at") == col("status_updated_at")
    calendar_col, business_col = minute_columns("agent_wait_time")
    has_no_business_time = col(calendar_col).isNotNull() & col(business_col).isNull()
    return (
        ticket_metrics(helpdesk, ScheduleMode.MULTIPLE, as_of)
        .join(unsolved_df, "ticket_id", "left")
        .select(
            "ticket_id",
            *METRIC_COLUMNS,
            (may_be_waiting | has_no_business_time).alias("changes_with_time"),
        )
    )


def _compute_lookup_checksum(helpdesk: Helpdesk) -> int | None:
    """Return a checksum of staff IDs and schedules, which have no sync timestamp and can affect any ticket."""
    hashes = (
        df.select(xxhash64(*df.columns).alias("hash"))
        for df in (get_staff_ids(helpdesk), helpdesk[SCHEDULES])
    )
    return reduce(DataFrame.union, hashes).agg(bit_xor("hash")).first()[0]
