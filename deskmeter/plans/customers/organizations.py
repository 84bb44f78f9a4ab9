"""Service metrics per customer organization. Each ticket is attributed to its requester's organization."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    lit,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal, month_start, to_seconds
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.joins import skew_join, salted_join
from deskmeter.operators.temporal import build_state_intervals, with_span_start
from deskmeter.plans.events import get_event_times, get_field_changes, select_tickets
from deskmeter.plans.lifecycle.flow import reopen_cycles
from deskmeter.plans.metrics.durations import business_column, with_durations
from deskmeter.plans.sla.outcomes import compute_outcomes
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, USERS
from deskmeter.vocabulary import WAIT_STATUSES, ScheduleMode
from deskmeter.workspace import materialize


def organization_service_report(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return solved, reopened and breached counts and mean business minutes per organization and creation month."""
    helpdesk = open_helpdesk(spark, source)
    breached_df = compute_outcomes(helpdesk, run_dates.as_of(as_of)).where(
        col("outcome") == "breached"
    )
    flags_df = (
        breached_df.select("ticket_id", lit(True).alias("is_breach"))
        .union(reopen_cycles(spark, helpdesk).select("ticket_id", lit(False)))
        .groupBy("ticket_id")
        .agg(
            bool_or("is_breach").alias("breached"),
            bool_or(~col("is_breach")).alias("reopened"),
        )
    )
    events_df = (
        get_event_times(helpdesk)
        .drop("first_solved_at")
        .join(_get_ticket_organizations(helpdesk), "ticket_id")
    )
    return (
        with_durations(
            helpdesk,
            events_df,
            ScheduleMode.MULTIPLE,
            "reply_time",
            "full_resolution_time",
        )
        .join(flags_df, "ticket_id", "left")
        .groupBy("organization_id", month_start("created_at").alias("month_start"))
        .agg(
            count("*").alias("ticket_count"),
            count("solved_at").alias("solved_count"),
            count_if("reopened").alias("reopened_count"),
            avg(business_column("reply_time")).alias("mean_reply_minutes"),
            avg(business_column("full_resolution_time")).alias(
                "mean_resolution_minutes"
            ),
            count_if("breached").alias("breached_count"),
        )
    )


def organization_waiting_spans(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return the continuous periods in which an organization was waiting for staff on at least one ticket."""
    helpdesk = open_helpdesk(spark, source)
    hot_tickets = helpdesk.busy_tickets(HISTORY)
    ticket_waits_df = (
        build_state_intervals(
            get_field_changes(helpdesk[HISTORY], "status"),
            hot_tickets,
            timestamp_literal(run_dates.as_of(as_of)),
        )
        .where(
            col("status.value").isin(*WAIT_STATUSES["requester_wait"])
            & (col("start") < col("end"))
        )
        .drop("status")
    )
    org_waits_df = materialize(
        salted_join(
            ticket_waits_df,
            _get_ticket_organizations(helpdesk),
            ["ticket_id"],
            hot_tickets,
        )
    )
    return (
        with_span_start(
            org_waits_df,
            "start",
            "end",
            find_hot_keys(org_waits_df, "organization_id", to_seconds("start")),
        )
        .groupBy("organization_id", "span_start")
        .agg(
            F.max("end").alias("span_end"),
            count_distinct("ticket_id").alias("ticket_count"),
        )
    )


def _get_ticket_organizations(helpdesk: Helpdesk) -> DataFrame:
    user_orgs_df = (
        helpdesk[USERS]
        .select(col("id").alias("requester_id"), "organization_id")
        .dropna()
    )
    return skew_join(
        select_tickets(helpdesk, "requester_id"), user_orgs_df, "requester_id"
    ).drop("requester_id")
