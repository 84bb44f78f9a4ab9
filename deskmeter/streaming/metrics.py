"""Streaming job that incrementally maintains the ticket metrics table by merging new rows into stored summaries.

Each ticket's history is compacted to milestone rows: the last write per user, station (group or assignee) and event
type, plus the first solve and first assignment. Wait times, reopens and replies are aggregated per day. A day is
recomputed only if it has new rows or its context from the surrounding days has changed, so a micro-batch does not
reread the full history of a hot ticket.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import to_utc_date, timestamp_literal, to_seconds
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import (
    find_hot_keys,
    get_shuffle_partitions,
    get_rows_per_task,
    estimate_partition_count,
)
from deskmeter.operators.temporal import combine
from deskmeter.operators.timeline import Timeline, following, latest, previous
from deskmeter.plans.events import (
    CHANGE_COLUMNS,
    get_field_changes,
    get_schedule_changes,
)
from deskmeter.plans.metrics.durations import DURATION_EVENTS, with_durations
from deskmeter.plans.metrics.rollup import (
    METRIC_COLUMNS,
    STATION_COUNTS,
    aggregate_comment_activity,
    aggregate_history_milestones,
)
from deskmeter.plans.metrics.waits import (
    WAIT_COLUMNS,
    to_status_slices,
    slice_aggregates,
    with_business_minutes,
)
from deskmeter.sources.helpdesk import Helpdesk, open_helpdesk
from deskmeter.sources.schemas import ASSIGNMENTS, COMMENTS, HISTORY, TICKETS
from deskmeter.sources.stored import KeyedTable
from deskmeter.streaming.job import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    demultiplex,
    multiplex,
)
from deskmeter.streaming.touched import AffectedTickets
from deskmeter.vocabulary import ScheduleMode
from deskmeter.workspace import (
    materialize_and_count,
    materialize_and_aggregate,
    materialize_as_table,
)

_TICKET_DAY_KEY = ["ticket_id", "day"]
_ATTRIBUTES = ("status", "schedule_id")


def stream_ticket_metrics(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    as_of: datetime | None = None,
) -> DataFrame:
    """Maintain the multi-schedule ticket metrics. Events may arrive before their ticket.

    Without `as_of`, a ticket's open interval is counted up to the last batch that affected the ticket.
    """
    job = StreamJob(spark, source, "ticket_metrics", store, pace)
    lookups = open_helpdesk(spark, source)
    event_log = job.daily_log("events", "day")
    days_table = job.ticket_table("days", _TICKET_DAY_KEY)
    facts_table = job.ticket_table("facts", ["ticket_id"])
    metrics_table = job.table("metrics", ["ticket_id"])
    streams = {
        TICKETS: job.read(TICKETS).select(
            "id", "created_at", "requester_id", "assignee_id"
        ),
        HISTORY: job.read(HISTORY).select(*CHANGE_COLUMNS),
        ASSIGNMENTS: job.read(ASSIGNMENTS).drop("synced_at"),
        COMMENTS: job.read(COMMENTS).drop("body", "synced_at"),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("ticket_id", coalesce("ticket_id", "id"))
        batch_df, batch_size = materialize_and_aggregate(
            batch_df, count("*"), partial(materialize_as_table, compression="zstd")
        )
        # The days table is written before the facts table, so there are no rows to look up until it exists.
        affected_tickets = AffectedTickets.of(
            batch_df if days_table.exists else batch_df.limit(0)
        )
        new_events_df = event_log.add(
            _extract_events(lookups.with_tables(demultiplex(batch_df, streams))),
            batch_id,
        )
        stale_days_df = materialize_as_table(
            _find_stale_days(
                new_events_df, affected_tickets, days_table, run_dates.as_of(as_of)
            )
        )
        events_df, event_count = new_events_df, batch_size
        if event_log.has_earlier_rows():
            earlier_df, earlier_count = materialize_and_count(
                event_log.matching(stale_days_df, _TICKET_DAY_KEY, "day", earlier=True)
            )
            events_df = new_events_df.unionByName(earlier_df)
            event_count = batch_size + earlier_count
        daily_totals_df = affected_tickets.merge_into(
            days_table,
            _compute_daily_totals(lookups, stale_days_df, events_df, event_count),
        )
        facts_df = _union_stored_facts(batch_df, affected_tickets, facts_table)
        facts_table.merge(_compact_facts(facts_df))
        # Compaction only deduplicates assignments, so use the uncompacted ones, which can be read without scanning the other tables' rows.
        tables = demultiplex(facts_table.last_written(), streams) | {
            ASSIGNMENTS: demultiplex(facts_df, streams)[ASSIGNMENTS]
        }
        metrics_table.merge(
            _compute_metrics(lookups.with_tables(tables), daily_totals_df)
        )

    return job.run(multiplex(streams), process_batch, metrics_table)


def _extract_events(batch_tables: Helpdesk) -> DataFrame:
    """Return a batch's status writes and schedule assignments, plus one comment summary row per ticket and day."""
    day = to_utc_date("at").alias("day")
    changes_df = combine(
        get_field_changes(batch_tables[HISTORY], "status"),
        get_schedule_changes(batch_tables),
    ).select("*", day)
    return combine(
        changes_df,
        aggregate_comment_activity(
            batch_tables, batch_tables[COMMENTS], "ticket_id", day
        ),
    )


def _find_stale_days(
    new_events_df: DataFrame,
    affected_tickets: AffectedTickets,
    days_table: KeyedTable,
    as_of: datetime,
) -> DataFrame:
    """Return the ticket days to recompute, each with its `context`: the initial state and the last interval's end."""
    last_writes = _last_write_columns()
    ticket_window = Window.partitionBy("ticket_id").orderBy("day")
    preceding_window = ticket_window.rowsBetween(Window.unboundedPreceding, -1)
    next_change = expr("lead(first_at) IGNORE NULLS").over(ticket_window)
    context = struct(
        *(
            F.max(f"last_{name}").over(preceding_window)[name].alias(name)
            for name in _ATTRIBUTES
        ),
        least(next_change, timestamp_literal(as_of)).alias("until"),
    )
    boundaries_df = new_events_df.withColumns(
        {"first_at": col("at"), "is_new": lit(True), **last_writes}
    )
    stored_context = lit(None)
    if days_table.exists:
        stored_df = affected_tickets.rows_in(days_table).select(
            *_TICKET_DAY_KEY, "first_at", *last_writes, "context"
        )
        boundaries_df = combine(boundaries_df, stored_df)
        stored_context = when(count("is_new") == 0, F.max("context"))
    return (
        boundaries_df.groupBy(*_TICKET_DAY_KEY)
        .agg(
            F.min("first_at").alias("first_at"),
            *map(_max_column, last_writes),
            stored_context.alias("assumed"),
        )
        .withColumn("context", context)
        .where(~col("context").eqNullSafe(col("assumed")))
        .select(*_TICKET_DAY_KEY, "context")
    )


def _last_write_columns() -> dict[str, Column]:
    return {
        f"last_{name}": when(col(name).isNotNull(), struct("at", name))
        for name in _ATTRIBUTES
    }


def _compute_daily_totals(
    lookups: Helpdesk, stale_days_df: DataFrame, events_df: DataFrame, event_count: int
) -> DataFrame:
    """Aggregate the stale days' events. A single shuffle attaches their context, orders them and sorts the result."""
    position = to_seconds(coalesce("at", col("day").cast("timestamp_ntz")))
    hot_days = find_hot_keys(events_df, _TICKET_DAY_KEY, position)
    # Two batches may log identical comment totals, which would be wrongly deduplicated when a hot day is split.
    is_hot_comment = col("at").isNull() & hot_days.is_hot()
    other_events_df = events_df.where(~is_hot_comment)
    hot_comments_df = events_df.where(is_hot_comment)

    def union_comments_and_repartition(df: DataFrame) -> DataFrame:
        return combine(df, hot_comments_df).repartitionByRange(
            estimate_partition_count(df, event_count), *_TICKET_DAY_KEY
        )

    # A day's context row has a null timestamp, so it sorts before the changes.
    timeline = Timeline.of(
        combine(other_events_df, stale_days_df),
        _TICKET_DAY_KEY,
        ["at", *_ATTRIBUTES],
        hot_days,
        position,
        union_comments_and_repartition,
    )
    daily_timeline = timeline.scan(
        **{f"held_{name}": latest(col(name)) for name in (*_ATTRIBUTES, "context")},
        status_before=previous(col("status")),
        end=following(col("at")),
    )
    intervals_df = daily_timeline.rows().withColumns(
        {
            **_last_write_columns(),
            **{
                name: coalesce(f"held_{name}", f"held_context.{name}")
                for name in _ATTRIBUTES
            },
            "status_before": coalesce("status_before", "held_context.status"),
            "start": col("at"),
            "end": greatest("at", least("end", "held_context.until")),
        }
    )
    boundary_columns = [*_last_write_columns(), "context"]
    slices_df = to_status_slices(
        intervals_df,
        *_TICKET_DAY_KEY,
        "at",
        *boundary_columns,
        "replies",
        "replied_at",
        "latest_comment_added_at",
    )
    return (
        with_business_minutes(lookups, slices_df)
        .groupBy(*_TICKET_DAY_KEY)
        .agg(
            F.min("at").alias("first_at"),
            *map(_max_column, boundary_columns),
            *slice_aggregates(),
            *_comment_aggregates(),
        )
    )


def _union_stored_facts(
    batch_df: DataFrame, affected_tickets: AffectedTickets, facts_table: KeyedTable
) -> DataFrame:
    new_facts_df = batch_df.where(col("table_name") != COMMENTS)
    return (
        new_facts_df.unionByName(
            materialize_as_table(affected_tickets.rows_in(facts_table))
        )
        if facts_table.exists
        else new_facts_df
    )


def _compact_facts(df: DataFrame) -> DataFrame:
    """Return the milestone rows, range-partitioned by ticket in one shuffle. Hot tickets are pre-aggregated first."""
    hot_keys = find_hot_keys(df, "ticket_id", lit(0))
    row_count = hot_keys.row_count - hot_keys.hot_row_count
    if hot_keys:
        compacted_df, compacted_count = materialize_and_count(
            _select_milestone_rows(df.where(hot_keys.is_hot()))
        )
        df = df.where(~hot_keys.is_hot()).unionByName(compacted_df)
        row_count = row_count + compacted_count
    return _select_milestone_rows(
        df.repartitionByRange(estimate_partition_count(df, row_count), "ticket_id")
    )


def _select_milestone_rows(df: DataFrame) -> DataFrame:
    """Deduplicate multiplexed rows and keep only the history rows that determine a milestone."""
    field = col("field_name")
    value = col("value")
    as_writer = col("as_writer")
    is_tracked = field.isin("status", *STATION_COUNTS)
    is_solved = value == "solved"
    masked_columns = {
        "field_name": when(~as_writer & is_tracked, field),
        "value": when(~as_writer & (field.isin(*STATION_COUNTS) | is_solved), value),
        "user_id": when(as_writer, col("user_id")),
    }
    is_relevant = (col("table_name") != HISTORY) | is_tracked | is_solved
    first_updated = F.min("updated")
    last_updated = F.max("updated")
    needs_first = ((field == "assignee_id") | is_solved) & (
        first_updated < last_updated
    )
    return (
        df.withColumn("as_writer", explode(lit([False, True])))
        .where(when(as_writer, col("user_id").isNotNull()).otherwise(is_relevant))
        .withColumns(masked_columns)
        .groupBy(*(name for name in df.columns if name != "updated"))
        .agg(
            explode(
                when(needs_first, array(first_updated, last_updated)).otherwise(
                    array(last_updated)
                )
            ).alias("updated")
        )
    )


def _compute_metrics(helpdesk: Helpdesk, days_df: DataFrame) -> DataFrame:
    hot_keys = helpdesk.busy_tickets(HISTORY)
    if hot_keys.row_count > get_rows_per_task(days_df.sparkSession) and not hot_keys:
        # Map-side aggregation cannot reduce milestone rows further, so shuffle by ticket once for all milestone steps.
        num_partitions = estimate_partition_count(days_df, hot_keys.row_count)
        helpdesk = helpdesk.with_tables(
            {
                HISTORY: helpdesk[HISTORY].repartition(
                    max(num_partitions, get_shuffle_partitions(days_df)), "ticket_id"
                )
            }
        )
    sums = (F.sum(name).alias(name) for name in ("reopens", *WAIT_COLUMNS))
    totals_df = days_df.groupBy("ticket_id").agg(*_comment_aggregates(), *sums)
    activity_df = (
        aggregate_history_milestones(helpdesk)
        .join(totals_df, "ticket_id", "left")
        .withColumn("reopens", coalesce_zero("reopens"))
    )
    return with_durations(
        helpdesk, activity_df, ScheduleMode.MULTIPLE, *DURATION_EVENTS
    ).select("ticket_id", *METRIC_COLUMNS)


def _comment_aggregates() -> list[Column]:
    reply_aggregates = [
        F.sum("replies").alias("replies"),
        F.min("replied_at").alias("replied_at"),
    ]
    return [*reply_aggregates, _max_column("latest_comment_added_at")]


def _max_column(name: str) -> Column:
    return F.max(name).alias(name)
