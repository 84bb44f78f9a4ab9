"""Ticket status transitions, status paths and reopen cycles."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    bit_xor,
    col,
    collect_list,
    count,
    count_distinct,
    sort_array,
    struct,
    when,
    xxhash64,
)

from deskmeter.functions.times import seconds_between
from deskmeter.functions.values import coalesce_none_label, coalesce_zero
from deskmeter.operators.graph import expected_cost
from deskmeter.operators.temporal import filter_transitions
from deskmeter.operators.timeline import (
    Timeline,
    following,
    latest,
    previous,
    running_count,
)
from deskmeter.plans.events import (
    get_field_changes,
    build_field_timeline,
    is_reopen,
    get_status_transitions,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.vocabulary import STATUSES, UNSOLVED_STATUSES
from deskmeter.workspace import materialize, materialize_as_table


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return the frequency of each status transition and the mean time spent in the preceding status."""
    return (
        get_status_transitions(open_helpdesk(spark, source))
        .scan(came_at=previous(col("at")))
        .rows()
        .where(col("came_from").isNotNull())
        .groupBy(
            col("came_from").alias("from_status"), col("status").alias("to_status")
        )
        .agg(
            count("*").alias("move_count"),
            count_distinct("ticket_id").alias("ticket_count"),
            avg(seconds_between("came_at", "at")).alias("mean_seconds"),
        )
        .withColumn(
            "move_share",
            col("move_count")
            / F.sum("move_count").over(Window.partitionBy("from_status")),
        )
    )


def status_paths(
    spark: SparkSession, source: Source, min_tickets: int = 5
) -> DataFrame:
    """Return the complete status paths shared by at least `min_tickets` tickets.

    A hot ticket's path may be too large to collect in one task. Equal paths have equal checksums, so a first pass over
    checksums gives an upper bound on the length of a shared path, and longer paths are never collected in full.
    """
    numbered_transitions = get_status_transitions(open_helpdesk(spark, source)).scan(
        step=running_count()
    )
    steps = materialize(numbered_transitions.rows().drop("came_from"))
    path_length = F.max("step").alias("length")
    total_tickets, max_shared_length = (
        steps.groupBy("ticket_id")
        .agg(path_length, bit_xor(xxhash64("step", "status")).alias("checksum"))
        .groupBy("length", "checksum")
        .count()
        .agg(
            F.sum("count"),
            coalesce_zero(F.max(when(col("count") >= min_tickets, col("length")))),
        )
        .first()
    )
    path = array_join(sort_array(collect_list(struct("step", "status")))["status"], ">")
    return (
        steps.where(col("step") <= max_shared_length + 1)
        .groupBy("ticket_id")
        .agg(
            path_length,
            path.alias("status_path"),
            seconds_between(F.min("at"), F.max("at")).alias("seconds"),
        )
        .where(col("length") <= max_shared_length)
        .groupBy("status_path")
        .agg(
            count("*").alias("ticket_count"),
            (count("*") / total_tickets).alias("ticket_share"),
            avg("seconds").alias("mean_seconds"),
        )
        .where(col("ticket_count") >= min_tickets)
    )


def reopen_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per reopen, with the time since the previous solve and the time until the next one."""
    status, at = col("status"), col("at")
    return (
        build_field_timeline(open_helpdesk(spark, source), "status")
        .scan(
            before=previous(struct(at, status)),
            solved_again_at=following(when(status == "solved", at)),
        )
        .where(is_reopen(col("before.status"), status))
        .scan(reopen_number=running_count())
        .rows()
        .select(
            "ticket_id",
            "reopen_number",
            col("before.at").alias("solved_at"),
            at.alias("reopened_at"),
            seconds_between("before.at", at).alias("held_seconds"),
            "solved_again_at",
            seconds_between(at, "solved_again_at").alias("rework_seconds"),
        )
    )


def expected_time_to_solve(
    spark: SparkSession, source: Source, steps: int = 50
) -> DataFrame:
    """Estimate the expected seconds until a solve for each group and status, over at most `steps` transitions.

    The observed transitions between (group, status) states form a Markov chain that terminates at a solve or close.
    """
    desk = open_helpdesk(spark, source)
    changes = get_field_changes(desk[HISTORY], "status", "group_id")
    state = struct(
        coalesce_none_label("group_id.value").alias("group_id"),
        col("status.value").alias("status"),
    )
    # Group writes have a null status, so they sort before status writes in the same second.
    timeline = Timeline.of(
        changes, ["ticket_id"], ["at", "status", "group_id"], desk.busy_tickets(HISTORY)
    )
    status_writes = timeline.scan(group_id=latest(col("group_id"))).where(
        col("status.value").isin(*STATUSES)
    )
    outgoing_count = F.sum("move_count").over(Window.partitionBy("source"))
    transitions = materialize_as_table(
        filter_transitions(status_writes, "status")
        .scan(target=following(state), left_at=following(col("at")))
        .rows()
        .where(
            col("status.value").isin(*UNSOLVED_STATUSES) & col("left_at").isNotNull()
        )
        .groupBy(state.alias("source"), "target")
        .agg(
            count("*").alias("move_count"),
            avg(seconds_between("at", "left_at")).alias("cost"),
        )
        .withColumn("probability", col("move_count") / outgoing_count)
    )
    return (
        transitions.groupBy("source")
        .agg(F.sum("move_count").alias("move_count"))
        .join(expected_cost(transitions, steps), "source")
        .select("source.*", "move_count", col("cost").alias("expected_seconds"))
    )
