"""Point-in-time ticket state, reconstructed from the field history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal
from deskmeter.operators.temporal import as_of_join, combine, build_versions
from deskmeter.plans.events import (
    get_field_changes,
    last_write,
    get_schedule_changes,
    select_tickets,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, COMMENTS, HISTORY
from deskmeter.vocabulary import STATE_FIELDS


def field_validity_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return numbered versions of each field (SCD Type 2) with contiguous, non-overlapping validity intervals."""
    desk = open_helpdesk(spark, source)
    writes = desk[HISTORY].withColumnRenamed("updated", "at")
    return build_versions(
        writes, ["ticket_id", "field_name"], "value", desk.busy_tickets(HISTORY)
    )


def state_at_comment(spark: SparkSession, source: Source) -> DataFrame:
    """Return every comment with its ticket's status, priority, group, assignee and schedule as of the comment time."""
    desk = open_helpdesk(spark, source)
    comments = desk[COMMENTS].select(
        col("id").alias("comment_id"), "ticket_id", "created"
    )
    changes = combine(
        get_field_changes(desk[HISTORY], *STATE_FIELDS), get_schedule_changes(desk)
    )
    hot_tickets = desk.busy_tickets(HISTORY, COMMENTS, ASSIGNMENTS)
    return as_of_join(comments, col("created"), changes, hot_tickets).distinct()


def ticket_state_as_of(
    spark: SparkSession, source: Source, moment: datetime | None = None
) -> DataFrame:
    """Return each ticket's state as of `moment`. `status_as_known` excludes late-arriving rows synced after it."""
    desk = open_helpdesk(spark, source)
    moment = run_dates.get("state_at", moment)
    cutoff = timestamp_literal(moment)
    last_writes = (
        desk.history_until(moment)
        .where(col("field_name").isin(*STATE_FIELDS))
        .groupBy("ticket_id")
        .agg(
            *(last_write(field)["value"].alias(field) for field in STATE_FIELDS),
            last_write("status")["updated"].alias("status_updated_at"),
            last_write("status", among=col("synced_at") <= cutoff)["value"].alias(
                "status_as_known"
            ),
        )
    )
    existing_tickets = (
        select_tickets(desk, "created_at")
        .where(col("created_at") <= cutoff)
        .drop("created_at")
    )
    return existing_tickets.join(last_writes, "ticket_id", "left")
