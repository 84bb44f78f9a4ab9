"""Repeat contact reports: tickets opened soon after another by the same requester, and follow-up chains."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from deskmeter.functions.times import DAY, add_seconds, seconds_between, to_seconds
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.graph import find_roots
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.joins import skew_join
from deskmeter.operators.timeline import Timeline, previous, running_sum
from deskmeter.plans.events import get_status_writes, select_tickets
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.workspace import materialize

# Event kinds for a requester's lookback window, in the order they are applied within the same second.
_LOOK, _TICKET_ENTERS, _TICKET_LEAVES, _SOLVE_ENTERS, _SOLVE_LEAVES = range(5)


def repeat_contacts(spark: SparkSession, source: Source, days: int = 7) -> DataFrame:
    """For each ticket, count the requester's other tickets created or first solved in the preceding `days` days.

    Creations and solves are counted with running sums of +1/-1 events, which avoids a self-join on the requester.
    """
    helpdesk = open_helpdesk(spark, source)
    lookback_seconds = days * DAY
    solves_df = (
        get_status_writes(helpdesk[HISTORY], "solved")
        .groupBy("ticket_id")
        .agg(F.min("at").alias("solved_at"))
    )
    tickets_df = select_tickets(helpdesk, "requester_id", "created_at").where(
        col("requester_id").isNotNull()
    )
    event_times = {
        _LOOK: col("created_at"),
        _TICKET_ENTERS: col("created_at"),
        _TICKET_LEAVES: add_seconds("created_at", lookback_seconds),
        _SOLVE_ENTERS: col("solved_at"),
        _SOLVE_LEAVES: add_seconds("solved_at", lookback_seconds),
    }
    events_df = tickets_df.join(solves_df, "ticket_id", "left").select(
        "requester_id",
        "ticket_id",
        coalesce_zero(
            seconds_between("solved_at", "created_at")
            .between(1, lookback_seconds)
            .cast("int")
        ).alias("own_solve"),
        inline(
            array(
                *(
                    struct(at.alias("at"), lit(kind).alias("kind"))
                    for kind, at in event_times.items()
                )
            )
        ),
    )
    kind = col("kind")

    def window_delta(enter_kind: int, exit_kind: int) -> Column:
        return when(kind == enter_kind, 1).when(kind == exit_kind, -1)

    hot_requesters = find_hot_keys(tickets_df, "requester_id", to_seconds("created_at"))
    return (
        Timeline.of(
            events_df.where(col("at").isNotNull()),
            ["requester_id"],
            ["at", "kind", "ticket_id"],
            hot_requesters,
        )
        .scan(
            recent_tickets=running_sum(window_delta(_TICKET_ENTERS, _TICKET_LEAVES)),
            recent_solves=running_sum(window_delta(_SOLVE_ENTERS, _SOLVE_LEAVES)),
            last_ticket=previous(when(kind == _TICKET_ENTERS, col("ticket_id"))),
        )
        .rows()
        .where(kind == _LOOK)
        .select(
            "ticket_id",
            "requester_id",
            "recent_tickets",
            when(col("recent_tickets") > 0, col("last_ticket")).alias(
                "previous_ticket_id"
            ),
            (col("recent_solves") - col("own_solve")).alias("recent_solves"),
        )
    )


def followup_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Return each ticket with the root of its follow-up chain, at any depth; nulls if its links form a cycle."""
    helpdesk = open_helpdesk(spark, source)
    edges_df = select_tickets(helpdesk, "followup_of").toDF("node", "parent")
    roots_df = find_roots(
        skew_join(edges_df, select_tickets(helpdesk).toDF("parent"), "parent")
    )
    # Tickets with no reachable root use their own ID as `root_id` until the final select, to avoid null key skew.
    tickets_df = materialize(
        select_tickets(helpdesk, "created_at")
        .join(roots_df, col("ticket_id") == col("node"), "left")
        .select(
            "ticket_id",
            "created_at",
            coalesce("root", "ticket_id").alias("root_id"),
            when(col("node").isNull(), 0).otherwise(col("steps")).alias("link_count"),
        )
    )
    cases_df = tickets_df.groupBy("root_id").agg(
        count("*").alias("case_size"),
        F.min(when(col("link_count") == 0, col("created_at"))).alias("began_at"),
    )
    enriched_df = skew_join(tickets_df, cases_df, "root_id")
    has_root = col("link_count").isNotNull()
    return enriched_df.select(
        "ticket_id",
        *(
            when(has_root, col(name)).alias(name)
            for name in ("root_id", "link_count", "case_size")
        ),
        seconds_between("began_at", "created_at").alias("seconds_since_root"),
    )
