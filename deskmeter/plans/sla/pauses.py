"""Intervals during which a ticket's agent work or requester wait clock is paused.

Requester wait time pauses while the ticket is pending. Agent work time also pauses while the ticket is on hold, and
while it is solved if it is later reopened. Reply clocks never pause.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import MINUTE, timestamp_literal, elapsed_units
from deskmeter.operators.joins import salted_join
from deskmeter.operators.sessions import build_sessions_by_rule
from deskmeter.operators.timeline import overall_max
from deskmeter.plans.events import build_field_timeline
from deskmeter.plans.sla.clocks import get_clock_targets
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.vocabulary import (
    AGENT_WORK,
    END_OF_TIME,
    FINISHED_STATUSES,
    REQUESTER_WAIT,
)

PAUSING_METRICS = (AGENT_WORK, REQUESTER_WAIT)
PAUSE_KEY = ["ticket_id", "metric"]


def sla_pause_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pauses of each metric that has a clock on the ticket. Ongoing pauses resume at `END_OF_TIME`."""
    desk = open_helpdesk(spark, source)
    tracked_metrics = (
        get_clock_targets(desk)
        .where(col("metric").isin(*PAUSING_METRICS))
        .select(*PAUSE_KEY)
        .distinct()
    )
    return salted_join(
        build_metric_pauses(desk),
        tracked_metrics,
        PAUSE_KEY,
        desk.busy_tickets(HISTORY),
        "left_semi",
    )


def sla_pause_totals(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return paused minutes per ticket and metric up to `as_of`, and whether the clock is currently paused."""
    return aggregate_pause_totals(
        sla_pause_sessions(spark, source), run_dates.as_of(as_of)
    )


def build_metric_pauses(desk: Helpdesk) -> DataFrame:
    """Return (ticket_id, metric, pause_time, resume_time) for both pausing metrics, even if the ticket has no clock."""
    status, at = col("status"), col("at")
    is_reopened_solve = (status == "solved") & (at < col("last_unsolved_at"))
    pause_conditions = {
        AGENT_WORK: (status.isin("pending", "hold") | is_reopened_solve).eqNullSafe(
            True
        ),
        REQUESTER_WAIT: status.eqNullSafe("pending"),
    }
    timeline = build_field_timeline(desk, "status").scan(
        last_unsolved_at=overall_max(when(~status.isin(*FINISHED_STATUSES), at))
    )
    sessions = build_sessions_by_rule(timeline, "metric", pause_conditions)
    return sessions.withColumn(
        "resume_time", coalesce("resume_time", timestamp_literal(END_OF_TIME))
    )


def aggregate_pause_totals(sessions: DataFrame, as_of: datetime) -> DataFrame:
    """Sum pause durations per ticket and metric up to `as_of`, truncating each session to whole minutes."""
    paused_minutes = elapsed_units(
        "pause_time", least("resume_time", timestamp_literal(as_of)), MINUTE
    )
    return sessions.groupBy(*PAUSE_KEY).agg(
        count("*").alias("session_count"),
        F.sum(greatest(paused_minutes, lit(0))).alias("total_paused"),
        bool_or(col("resume_time") == timestamp_literal(END_OF_TIME)).alias(
            "is_paused"
        ),
    )
