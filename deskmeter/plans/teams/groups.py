"""Ticket dwell times within support groups and transfers between them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal, month_start, seconds_between
from deskmeter.functions.values import coalesce_none_label
from deskmeter.operators.temporal import build_state_intervals
from deskmeter.operators.timeline import following, previous
from deskmeter.plans.events import (
    get_field_changes,
    get_field_transitions,
    wait_seconds_aggregates,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.vocabulary import UNSOLVED_STATUSES


def group_dwell_times(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each ticket's wait time in seconds, broken down by assigned group."""
    as_of = run_dates.as_of(as_of)
    desk = open_helpdesk(spark, source)
    status = col("status.value")
    return (
        build_state_intervals(
            get_field_changes(desk[HISTORY], "status", "group_id"),
            desk.busy_tickets(HISTORY),
            timestamp_literal(as_of),
        )
        .where(status.isin(*UNSOLVED_STATUSES) & (col("start") < col("end")))
        .groupBy("ticket_id", coalesce_none_label("group_id.value").alias("group_id"))
        .agg(*wait_seconds_aggregates(status, seconds_between("start", "end")))
        .select(
            "ticket_id",
            "group_id",
            "requester_wait_seconds",
            "agent_wait_seconds",
            "on_hold_seconds",
        )
    )


def group_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Count monthly transfers between each pair of groups, and how many were reversed by the next transfer."""
    return (
        get_field_transitions(open_helpdesk(spark, source), "group_id")
        .scan(came_at=previous(col("at")), goes_to=following(col("group_id")))
        .rows()
        .where(col("came_from").isNotNull())
        .groupBy(
            month_start("at").alias("month_start"),
            col("came_from").alias("from_group"),
            col("group_id").alias("to_group"),
        )
        .agg(
            count("*").alias("transfer_count"),
            count_distinct("ticket_id").alias("ticket_count"),
            count_if(col("goes_to") == col("came_from")).alias("bounce_count"),
            avg(seconds_between("came_at", "at")).alias("mean_stay_seconds"),
        )
    )
