"""Streaming job that maintains each SLA clock's target from policy events and priority writes.

Only the first event of each clock is stored. A clock's priority is the latest write at or before its start on the same
day, falling back to the latest write of an earlier day. A micro-batch therefore needs all writes for only a few days,
plus one row for each other day of the affected tickets.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc

from deskmeter.functions.times import to_utc_date
from deskmeter.operators.joins import lookup_join
from deskmeter.operators.ranking import first_per_key
from deskmeter.plans.sla.clocks import CLOCK_KEY, clock_metric, get_clock_targets
from deskmeter.sources.helpdesk import open_helpdesk
from deskmeter.sources.schemas import HISTORY, SLA_EVENTS
from deskmeter.streaming.job import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    demultiplex,
    multiplex,
)
from deskmeter.streaming.touched import AffectedTickets
from deskmeter.workspace import materialize, materialize_as_table

_TICKET_DAY_KEY = ["ticket_id", "day"]


def stream_sla_targets(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each SLA clock's target. A late event or priority write can insert, update or delete a clock's row."""
    job = StreamJob(spark, source, "sla_targets", store, pace)
    lookups = open_helpdesk(spark, source)
    priority_log = job.daily_log("priorities", "day")
    end_of_day_table = job.ticket_table("day_ends", _TICKET_DAY_KEY)
    first_events_table = job.ticket_table("first_events", CLOCK_KEY)
    targets_table = job.table("targets", CLOCK_KEY)
    priorities_df = (
        job.read(HISTORY)
        .where(col("field_name") == "priority")
        .drop("user_id", "synced_at")
    )
    streams = {
        SLA_EVENTS: job.read(SLA_EVENTS).drop("synced_at"),
        HISTORY: priorities_df.withColumn("day", to_utc_date("updated")),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize_as_table(batch_df)
        affected_tickets, (events_df, writes_df) = (
            AffectedTickets.of(batch_df),
            demultiplex(batch_df, streams).values(),
        )
        priority_log.add(writes_df.distinct(), batch_id)
        latest_first = [desc("updated"), desc("value")]
        end_of_day_table.merge(
            first_per_key(
                affected_tickets.added_to(end_of_day_table, writes_df),
                _TICKET_DAY_KEY,
                latest_first,
            )
        )

        if first_events_table.exists:
            events_df = events_df.unionByName(
                _find_affected_clocks(
                    affected_tickets.rows_in(first_events_table),
                    events_df,
                    writes_df,
                    affected_tickets.count,
                )
            )
        clocks_df = materialize(
            first_per_key(
                events_df, CLOCK_KEY, ["time", asc_nulls_last("sla_policy_id")]
            )
        )
        first_events_table.merge(clocks_df)

        same_day_writes_df = priority_log.matching(
            clocks_df.withColumn("day", to_utc_date("time")), _TICKET_DAY_KEY, "day"
        )
        candidate_writes_df = materialize(
            same_day_writes_df.unionByName(affected_tickets.rows_in(end_of_day_table))
        )
        targets_df = get_clock_targets(
            lookups.with_tables({SLA_EVENTS: clocks_df, HISTORY: candidate_writes_df})
        )
        targets_table.merge(
            targets_df, remove=clocks_df.withColumn("metric", clock_metric())
        )

    return job.run(multiplex(streams), process_batch, targets_table)


def _find_affected_clocks(
    stored_df: DataFrame, events_df: DataFrame, writes_df: DataFrame, ticket_count: int
) -> DataFrame:
    """Return the stored first events of clocks that have a new event or start at or after a new priority write."""
    earliest_writes_df = writes_df.groupBy("ticket_id").agg(
        F.min("updated").alias("written_at")
    )
    affected_by_write_df = lookup_join(
        stored_df, earliest_writes_df, "ticket_id", ticket_count
    ).where(col("time") >= col("written_at"))
    affected_by_event_df = stored_df.join(
        events_df.select(*CLOCK_KEY).distinct(), list(CLOCK_KEY), "left_semi"
    )
    return affected_by_event_df.unionByName(affected_by_write_df.drop("written_at"))
