"""The ticket metrics table: counts, milestones, durations and wait times, one row per ticket.

The `*_stations` columns count a ticket's distinct groups or assignees. A reopen is 'open' directly after 'solved', and
a reply is a public comment by staff. `assignee_updated_at` and `requester_updated_at` are the times of the last edits
by the ticket's current assignee and by its requester. Except for `reopens`, a column is null if it has no source rows.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, nullif, when

from deskmeter.dates import run_dates
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.joins import salted_join
from deskmeter.plans.events import get_comments_and_replies, select_tickets
from deskmeter.plans.lifecycle.flow import reopen_cycles
from deskmeter.plans.metrics.durations import (
    DURATION_EVENTS,
    has_resolution_row,
    minute_columns,
    with_durations,
)
from deskmeter.plans.metrics.waits import (
    WAIT_COLUMNS,
    select_wait_times,
    compute_status_totals,
)
from deskmeter.sources.catalog import publish
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import COMMENTS, HISTORY
from deskmeter.vocabulary import ScheduleMode

MILESTONE_COLUMNS = [
    "group_stations",
    "assignee_stations",
    "reopens",
    "replies",
    "assignee_updated_at",
    "requester_updated_at",
    "status_updated_at",
    "initially_assigned_at",
    "assigned_at",
    "solved_at",
    "latest_comment_added_at",
]
METRIC_COLUMNS = [*MILESTONE_COLUMNS, *minute_columns(*DURATION_EVENTS), *WAIT_COLUMNS]

# Maps each field to the output column that counts its distinct values (stations).
STATION_COUNTS = {"group_id": "group_stations", "assignee_id": "assignee_stations"}


def ticket_metrics_multi(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Publish the four component tables, then `ticket_metrics`, for helpdesks whose tickets change schedule."""
    return _publish_metrics(
        open_helpdesk(spark, source), ScheduleMode.MULTIPLE, run_dates.as_of(as_of)
    )


def ticket_metrics_single(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Publish the four component tables, then `ticket_metrics`, using the last schedule before each event."""
    return _publish_metrics(
        open_helpdesk(spark, source), ScheduleMode.SINGLE, run_dates.as_of(as_of)
    )


def ticket_milestones(spark: SparkSession, source: Source) -> DataFrame:
    """Return only the counts and event times of the metrics table, for helpdesks without business schedules."""
    desk = open_helpdesk(spark, source)
    reopens = (
        reopen_cycles(spark, desk).groupBy("ticket_id").agg(count("*").alias("reopens"))
    )
    activity = (
        compute_ticket_activity(desk)
        .join(reopens, "ticket_id", "left")
        .fillna(0, "reopens")
    )
    return activity.select("ticket_id", *MILESTONE_COLUMNS)


def ticket_metrics(desk: Helpdesk, mode: ScheduleMode, as_of: datetime) -> DataFrame:
    """Return `ticket_id` and the `METRIC_COLUMNS` for every ticket."""
    status_totals = compute_status_totals(desk, mode, as_of)
    return assemble_metrics(compute_activity_with_durations(desk, mode), status_totals)


def _publish_metrics(desk: Helpdesk, mode: ScheduleMode, as_of: datetime) -> DataFrame:
    status_totals = compute_status_totals(desk, mode, as_of)
    activity = compute_activity_with_durations(desk, mode)
    for duration in DURATION_EVENTS:
        publish(select_duration_table(activity, mode, duration), duration)
    publish(select_wait_times(status_totals), "wait_times")
    return publish(assemble_metrics(activity, status_totals), "ticket_metrics")


def compute_ticket_activity(desk: Helpdesk) -> DataFrame:
    """Compute the per-ticket counts and event times that do not depend on row order."""
    comment_activity = desk.per_ticket(
        COMMENTS,
        lambda comments: aggregate_comment_activity(desk, comments, "ticket_id"),
    )
    return aggregate_history_milestones(desk).join(
        comment_activity, "ticket_id", "left"
    )


def compute_activity_with_durations(desk: Helpdesk, mode: ScheduleMode) -> DataFrame:
    """Add reply and resolution times to the output of `compute_ticket_activity`."""
    return with_durations(desk, compute_ticket_activity(desk), mode, *DURATION_EVENTS)


def select_duration_table(
    activity: DataFrame, mode: ScheduleMode, duration: str
) -> DataFrame:
    """Select a reply or resolution table from the output of `compute_activity_with_durations`."""
    eligible = (
        activity
        if duration == "reply_time"
        else activity.where(has_resolution_row(mode))
    )
    return eligible.select("ticket_id", *minute_columns(duration))


def assemble_metrics(activity: DataFrame, status_totals: DataFrame) -> DataFrame:
    """Join the outputs of `compute_activity_with_durations` and `compute_status_totals` into the metrics table."""
    joined = activity.join(status_totals, "ticket_id", "left").withColumn(
        "reopens", coalesce_zero("reopens")
    )
    return joined.select("ticket_id", *METRIC_COLUMNS)


def aggregate_history_milestones(desk: Helpdesk) -> DataFrame:
    """Aggregate the history to one row per ticket in one scan, pre-aggregating by user and station before any shuffle.

    A station count is 0 if its field was only ever set to null, and null if the field was never written.
    """
    field = col("field_name")
    is_solve = col("value") == "solved"
    user_id = col("user_id")
    milestones = {
        "status_updated_at": (F.max, field == "status"),
        "initially_assigned_at": (F.min, field == "assignee_id"),
        "assigned_at": (F.max, field == "assignee_id"),
        "first_solved_at": (F.min, is_solve),
        "solved_at": (F.max, is_solve),
    }
    milestone_exprs = [
        agg_fn(when(condition, col("updated"))).alias(name)
        for name, (agg_fn, condition) in milestones.items()
    ]
    is_station_row = col("as_station")
    has_station = col("station").isNotNull().cast("int")
    station_flags = when(field.isin(*STATION_COUNTS), lit([False, True])).otherwise(
        lit([False])
    )
    grouping_keys = [
        when(~is_station_row, user_id).alias("user_id"),
        when(is_station_row, field).alias("station_field"),
        when(is_station_row, col("value")).alias("station"),
    ]

    def pre_aggregate(history: DataFrame) -> DataFrame:
        grouped = history.withColumn("as_station", explode(station_flags)).groupBy(
            "ticket_id", *grouping_keys
        )
        return grouped.agg(F.max("updated").alias("wrote_at"), *milestone_exprs)

    pre_aggregated = desk.per_ticket(HISTORY, pre_aggregate)
    tickets = select_tickets(desk, "created_at", "assignee_id", "requester_id")
    return (
        salted_join(
            pre_aggregated, tickets, ["ticket_id"], desk.busy_tickets(HISTORY), "right"
        )
        .groupBy("ticket_id")
        .agg(
            F.max("created_at").alias("created_at"),
            F.max(when(user_id == col("assignee_id"), col("wrote_at"))).alias(
                "assignee_updated_at"
            ),
            F.max(when(user_id == col("requester_id"), col("wrote_at"))).alias(
                "requester_updated_at"
            ),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in milestones.items()),
            *(
                F.sum(when(col("station_field") == field_name, has_station)).alias(name)
                for field_name, name in STATION_COUNTS.items()
            ),
        )
    )


def aggregate_comment_activity(
    desk: Helpdesk, comments: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate reply count, first reply time and latest comment time by `keys` derived from `ticket_id` and `at`."""
    return (
        get_comments_and_replies(desk, comments)
        .groupBy(*keys)
        .agg(
            nullif(count("replied_at"), lit(0)).alias("replies"),
            F.min("replied_at").alias("replied_at"),
            F.max("at").alias("latest_comment_added_at"),
        )
    )
