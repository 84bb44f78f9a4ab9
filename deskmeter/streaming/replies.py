"""Streaming jobs over staff replies: each ticket's first reply, and alerts for breached reply SLAs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, when

from deskmeter.dates import run_dates
from deskmeter.functions.times import timestamp_literal, rounded_minutes, to_seconds
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.temporal import combine, next_event_join
from deskmeter.plans.events import get_staff_replies
from deskmeter.plans.sla.breaches import compute_breach_times
from deskmeter.plans.sla.clocks import CLOCK_KEY
from deskmeter.sources.helpdesk import open_helpdesk
from deskmeter.sources.schemas import COMMENTS, TICKETS
from deskmeter.streaming.job import AVAILABLE_NOW, Pace, StreamJob
from deskmeter.streaming.touched import AffectedTickets
from deskmeter.vocabulary import REPLY_METRICS
from deskmeter.workspace import materialize


def stream_first_reply(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a table of all tickets with their first staff reply, regardless of which arrives first.

    Both streams feed a single aggregation which, unlike a stream-stream join, keeps only one reply per ticket in state.
    """
    job = StreamJob(spark, source, "first_reply", store, pace)
    replies_table = job.table("replies", ["ticket_id"])
    tickets_df = job.read(TICKETS).select(col("id").alias("ticket_id"), "created_at")
    first_replies_df = (
        combine(
            tickets_df,
            get_staff_replies(open_helpdesk(spark, source), job.read(COMMENTS)),
        )
        .groupBy("ticket_id")
        .agg(
            F.min("created_at").alias("created_at"),
            F.min(when(col("at").isNotNull(), struct("at", "id", "user_id"))).alias(
                "reply"
            ),
        )
        .where(col("created_at").isNotNull())
        .select(
            "ticket_id",
            "created_at",
            col("reply.at").alias("replied_at"),
            col("reply.user_id").alias("replied_by"),
            rounded_minutes("created_at", "reply.at").alias("reply_minutes"),
        )
    )
    return job.run(
        first_replies_df,
        lambda batch_df, _: replies_table.merge(batch_df),
        replies_table,
        "update",
    )


def stream_reply_breach_alerts(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain an alert for each breached reply SLA clock. A late-arriving reply that met the deadline retracts it.

    Stream time follows the latest comment timestamp and advances to `as_of` once the stream has caught up. Deadlines
    are computed when the store is initialized and kept in two sort orders: by ticket for reply lookups, and by time.
    """
    helpdesk = open_helpdesk(spark, source)
    job = StreamJob(spark, source, "reply_breach_alerts", store, pace)
    clocks_table = job.ticket_table("clocks", CLOCK_KEY)
    alerts_table = job.table("alerts", CLOCK_KEY)
    deadlines_table = job.table(
        "deadlines", ["due_second", "ticket_id"], sorted_by="due_second"
    )
    if not clocks_table.exists:
        breach_times_df = compute_breach_times(
            helpdesk, run_dates.as_of(as_of), REPLY_METRICS
        )
        null_replied_at = lit(None).cast("timestamp_ntz").alias("replied_at")
        clocks_table.replace(
            materialize(
                breach_times_df.select(
                    *CLOCK_KEY, "sla_start_time", "breach_time", null_replied_at
                )
            )
        )
    if not deadlines_table.exists:
        deadlines_table.replace(
            clocks_table.read()
            .select(to_seconds("breach_time").alias("due_second"), "ticket_id")
            .distinct()
        )

    def advance_stream_time(
        target_time: datetime, answered_df: DataFrame | None = None
    ) -> None:
        """Advance stream time, evaluating newly expired deadlines and re-evaluating the clocks in `answered_df`."""
        previous_time = (
            datetime.fromisoformat(alerts_table.marks["time"])
            if alerts_table.exists
            else datetime.min
        )
        now = max(previous_time, target_time)
        deadline = col("breach_time")
        expired_df = deadlines_table.read(
            col("due_second").between(
                to_seconds(timestamp_literal(previous_time)),
                to_seconds(timestamp_literal(now)),
            )
        )
        due_df = (
            AffectedTickets.of(expired_df)
            .rows_in(clocks_table)
            .where(
                (deadline >= timestamp_literal(previous_time))
                & (deadline < timestamp_literal(now))
            )
        )
        if answered_df is not None:
            due_df = due_df.unionByName(
                answered_df.where(deadline < timestamp_literal(previous_time))
            )
        is_on_time = (col("replied_at") <= deadline).eqNullSafe(True)
        breached_df = due_df.where(~is_on_time).select(
            *CLOCK_KEY, "breach_time", "replied_at"
        )
        alerts_table.merge(
            breached_df, remove=due_df.where(is_on_time), time=now.isoformat()
        )

    def process_batch(comments_df: DataFrame, _batch_id: int) -> None:
        replies_df = materialize(
            get_staff_replies(helpdesk, comments_df).select("ticket_id", "at")
        )
        answered_df = materialize(
            _find_earlier_replies(
                AffectedTickets.of(replies_df).rows_in(clocks_table), replies_df
            )
        )
        clocks_table.merge(answered_df)
        max_event_time = (
            comments_df.where(
                col("created") <= timestamp_literal(run_dates.as_of(as_of))
            )
            .agg(F.max("created"))
            .first()[0]
        )
        advance_stream_time(max_event_time or datetime.min, answered_df)

    job.run(job.read(COMMENTS).drop("body"), process_batch, alerts_table)
    advance_stream_time(run_dates.as_of(as_of))
    return alerts_table.read()


def _find_earlier_replies(clocks_df: DataFrame, replies_df: DataFrame) -> DataFrame:
    """Return the clocks answered in `replies_df` no later than any stored reply, with `replied_at` updated."""
    hot_keys = find_hot_keys(
        replies_df.union(clocks_df.select("ticket_id", "sla_start_time")),
        "ticket_id",
        to_seconds("at"),
    )
    return (
        next_event_join(
            clocks_df,
            col("sla_start_time"),
            replies_df,
            ["ticket_id"],
            hot_keys,
            "answered_at",
        )
        .withColumn("replied_at", least("replied_at", "answered_at"))
        .where(col("replied_at") == col("answered_at"))
        .drop("answered_at")
    )
