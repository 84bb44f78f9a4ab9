"""Reply times per customer turn. A turn is a run of public customer comments with no staff reply in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from deskmeter.functions.times import (
    minute_of_week,
    rounded_minutes,
    seconds_between,
    to_seconds,
)
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.joins import salted_join
from deskmeter.operators.temporal import combine, overlap_join
from deskmeter.operators.timeline import Timeline, following, previous, running_count
from deskmeter.plans.calendars import get_standard_hours
from deskmeter.plans.events import build_schedule_versions
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, COMMENTS, USERS
from deskmeter.vocabulary import CUSTOMER_ROLE, STAFF_ROLES
from deskmeter.workspace import materialize


def next_reply_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer turn with the next staff reply, if any, and the wait time in seconds."""
    helpdesk = open_helpdesk(spark, source)
    authors_df = (
        helpdesk[USERS]
        .where(col("role").isin(CUSTOMER_ROLE, *STAFF_ROLES))
        .select(
            col("id").alias("user_id"), (col("role") == CUSTOMER_ROLE).alias("asks")
        )
    )
    public_comments_df = (
        helpdesk[COMMENTS]
        .where("public")
        .select("ticket_id", "created", "id", "user_id")
    )
    hot_users = find_hot_keys(public_comments_df, "user_id", to_seconds("created"))
    messages_df = salted_join(
        hot_users.without_mass_copies(public_comments_df),
        authors_df,
        ["user_id"],
        hot_users,
    )
    is_customer = col("asks")
    return (
        Timeline.of(
            messages_df,
            ["ticket_id"],
            ["created", "id"],
            helpdesk.busy_tickets(COMMENTS),
        )
        .distinct()
        .scan(
            continues=previous(is_customer),
            answered_at=following(when(~is_customer, col("created"))),
            answered_by=following(when(~is_customer, col("user_id"))),
        )
        .where(is_customer)
        .scan(turn_number=running_count(~col("continues").eqNullSafe(True)))
        .rows()
        .groupBy("ticket_id", "turn_number")
        .agg(
            F.min("created").alias("asked_at"),
            count("*").alias("message_count"),
            F.min("answered_at").alias("answered_at"),
            F.min("answered_by").alias("answered_by"),
        )
        .withColumn("wait_seconds", seconds_between("asked_at", "answered_at"))
    )


def next_reply_business_minutes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each answered turn's wait in calendar and business minutes, summed over the schedules in effect."""
    helpdesk = open_helpdesk(spark, source)
    hot_tickets = helpdesk.busy_tickets(COMMENTS, ASSIGNMENTS)
    turn_keys = ["ticket_id", "turn_number"]
    answered_df = materialize(
        next_reply_times(spark, helpdesk)
        .select(*turn_keys, "asked_at", "answered_at")
        .dropna()
    )
    segments_df = (
        overlap_join(
            answered_df,
            "asked_at",
            "answered_at",
            build_schedule_versions(helpdesk),
            hot_tickets,
        )
        .where(col("schedule_id").isNotNull())
        .withColumn("calendar_minutes", rounded_minutes("overlap_start", "overlap_end"))
    )
    durations_df = get_standard_hours(helpdesk).measure(
        segments_df,
        minute_of_week("overlap_start"),
        {"business_minutes": col("calendar_minutes")},
    )
    return (
        combine(durations_df, answered_df)
        .groupBy(*turn_keys)
        .agg(
            count("schedule_id").alias("segment_count"),
            *(
                F.sum(coalesce_zero(name)).alias(name)
                for name in ("calendar_minutes", "business_minutes")
            ),
        )
    )
