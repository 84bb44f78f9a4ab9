"""Event DataFrames shared by the plans: field writes, staff replies, solves and schedule assignments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, when

from deskmeter.functions.values import coalesce_zero, wait_time_for_status
from deskmeter.operators.joins import is_broadcastable, salted_join
from deskmeter.operators.ranking import first_per_key
from deskmeter.operators.temporal import (
    combine,
    filter_transitions,
    build_versions,
    change_entry,
)
from deskmeter.operators.timeline import Timeline
from deskmeter.sources.helpdesk import Helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, COMMENTS, HISTORY, TICKETS, USERS
from deskmeter.vocabulary import STAFF_ROLES, STATUSES, WAIT_STATUSES

# Deduplication key: history rows that match on these columns represent the same change.
CHANGE_COLUMNS = ("ticket_id", "field_name", "value", "updated", "user_id")


def select_tickets(desk: Helpdesk, *columns: Column | str) -> DataFrame:
    """Select columns from the ticket table, with `id` aliased to `ticket_id` to match the other tables."""
    return desk[TICKETS].select(col("id").alias("ticket_id"), *columns)


def get_field_writes(history: DataFrame, field: str) -> DataFrame:
    """Return the writes to one field as (ticket_id, at, <field>) rows."""
    return history.where(col("field_name") == field).select(
        "ticket_id", col("updated").alias("at"), col("value").alias(field)
    )


def get_field_changes(history: DataFrame, *fields: str) -> DataFrame:
    """Return the writes to the given fields as a change log, using a single scan."""
    return history.where(col("field_name").isin(*fields)).select(
        "ticket_id",
        col("updated").alias("at"),
        *(
            when(col("field_name") == field, change_entry(col("value"))).alias(field)
            for field in fields
        ),
    )


def last_write(field: str, among: Column | None = None) -> Column:
    """Aggregate history rows to the (updated, value) struct of a field's latest write, optionally filtered by `among`."""
    is_field = col("field_name") == field
    return F.max(
        when(
            is_field if among is None else is_field & among, struct("updated", "value")
        )
    )


def build_field_timeline(
    desk: Helpdesk, field: str, until: datetime | None = None
) -> Timeline:
    """Build a per-ticket timeline of one field's writes, ordered by time then value, optionally up to `until`."""
    writes = get_field_writes(
        desk.history_until(until) if until else desk[HISTORY], field
    )
    return Timeline.of(writes, ["ticket_id"], ["at", field], desk.busy_tickets(HISTORY))


def get_field_transitions(desk: Helpdesk, field: str) -> Timeline:
    """Return the writes that change a field's value, with the previous value in `came_from`. Nulls are ignored."""
    return filter_transitions(
        build_field_timeline(desk, field).where(col(field).isNotNull()), field
    )


def get_status_transitions(desk: Helpdesk) -> Timeline:
    """Return status transitions like `get_field_transitions`, ignoring values that are not valid statuses."""
    return filter_transitions(
        build_field_timeline(desk, "status").where(col("status").isin(*STATUSES)),
        "status",
    )


def solve_times(history: DataFrame) -> DataFrame:
    """Return the first and last solve time of each solved ticket. Any field set to 'solved' counts as a solve."""
    solves = history.where(col("value") == "solved").groupBy("ticket_id")
    return solves.agg(
        F.min("updated").alias("first_solved_at"), F.max("updated").alias("solved_at")
    )


def get_status_writes(history: DataFrame, *statuses: str) -> DataFrame:
    """Return the (ticket_id, at, status, user_id) rows that set one of the given statuses."""
    return history.where(
        (col("field_name") == "status") & col("value").isin(*statuses)
    ).select(
        "ticket_id", col("updated").alias("at"), col("value").alias("status"), "user_id"
    )


def get_staff_ids(desk: Helpdesk) -> DataFrame:
    """Return the `user_id` of every agent and admin."""
    return desk[USERS].where(_is_staff()).select(col("id").alias("user_id"))


def filter_by_staff(desk: Helpdesk, df: DataFrame, *tables: str) -> DataFrame:
    """Filter `df` to the rows written by staff. `tables` names its source tables, which are used to find hot keys.

    The staff list grows with the helpdesk. When it is too large to broadcast, hot user IDs are salted to avoid skew.
    """
    if _is_staff_broadcastable(desk):
        return df.join(broadcast(get_staff_ids(desk)), "user_id")
    return salted_join(
        df, get_staff_ids(desk), ["user_id"], desk.busy_keys("user_id", *tables)
    )


def _is_staff_broadcastable(desk: Helpdesk) -> bool:
    return is_broadcastable(desk[USERS], desk.max_rows(USERS, _is_staff()))


def _is_staff() -> Column:
    return col("role").isin(*STAFF_ROLES)


def get_staff_replies(desk: Helpdesk, comments: DataFrame) -> DataFrame:
    """Return the public staff comments in `comments` as (ticket_id, at, id, user_id) rows."""
    replies = filter_by_staff(
        desk,
        comments.where("public").select("ticket_id", "created", "id", "user_id"),
        COMMENTS,
    )
    return replies.select("ticket_id", col("created").alias("at"), "id", "user_id")


def get_comments_and_replies(desk: Helpdesk, comments: DataFrame) -> DataFrame:
    """Return (ticket_id, at, replied_at) rows: at least one per comment, and one with `replied_at` per staff reply."""
    at = col("created").alias("at")
    if not _is_staff_broadcastable(desk):
        replies = get_staff_replies(desk, comments).select(
            "ticket_id", "at", col("at").alias("replied_at")
        )
        return combine(comments.select("ticket_id", at), replies)
    flagged = comments.join(
        broadcast(get_staff_ids(desk).withColumn("by_staff", lit(True))),
        "user_id",
        "left",
    )
    return flagged.select(
        "ticket_id", at, when(col("public") & col("by_staff"), at).alias("replied_at")
    )


def first_replies(desk: Helpdesk, comments: DataFrame) -> DataFrame:
    """Return the time of the first staff reply as `replied_at`, for each ticket that has one."""
    return (
        get_staff_replies(desk, comments)
        .groupBy("ticket_id")
        .agg(F.min("at").alias("replied_at"))
    )


def get_schedule_assignments(desk: Helpdesk) -> DataFrame:
    """Return the schedule assignments as (ticket_id, at, schedule_id) rows."""
    return desk[ASSIGNMENTS].select(
        "ticket_id", col("created_at").alias("at"), "schedule_id"
    )


def get_schedule_changes(desk: Helpdesk) -> DataFrame:
    """Return the schedule assignments as a change log."""
    return get_schedule_assignments(desk).withColumn(
        "schedule_id", change_entry(col("schedule_id"))
    )


def build_schedule_versions(desk: Helpdesk) -> DataFrame:
    """Return each ticket's distinct schedule assignments with their validity intervals."""
    return build_versions(
        get_schedule_assignments(desk),
        ["ticket_id"],
        "schedule_id",
        desk.busy_tickets(ASSIGNMENTS),
    )


def get_first_schedules(desk: Helpdesk) -> DataFrame:
    """Return the first `schedule_id` assigned to each ticket."""
    return first_per_key(
        get_schedule_assignments(desk), ["ticket_id"], ["at", "schedule_id"]
    ).drop("at")


def get_event_times(desk: Helpdesk, *columns: str) -> DataFrame:
    """Return every ticket with `created_at`, `columns` and its first reply, first solve and last solve times."""
    return (
        select_tickets(desk, "created_at", *columns)
        .join(first_replies(desk, desk[COMMENTS]), "ticket_id", "left")
        .join(solve_times(desk[HISTORY]), "ticket_id", "left")
    )


def is_reopen(previous_status: Column, status: Column) -> Column:
    """Return whether two consecutive status writes reopen a ticket."""
    return (previous_status == "solved") & (status == "open")


def wait_seconds_aggregates(status: Column, seconds: Column) -> list[Column]:
    """Sum status intervals into a `<wait_type>_seconds` column per wait type, defaulting to 0."""
    return [
        coalesce_zero(F.sum(wait_time_for_status(wait_type, status, seconds))).alias(
            f"{wait_type}_seconds"
        )
        for wait_type in WAIT_STATUSES
    ]
