"""Per-agent activity, workload and quality review reports.

Automation accounts can write a large share of all rows, so ordered per-agent operations use the same skew handling
as per-ticket ones.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    MINUTE,
    WEEK,
    timestamp_literal,
    month_start,
    seconds_between,
    to_seconds,
)
from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.ranking import top_n_per_key
from deskmeter.operators.temporal import (
    combine,
    compute_concurrency_deltas,
    build_state_intervals,
    with_span_start,
)
from deskmeter.operators.timeline import Timeline, following, running_count, running_sum
from deskmeter.plans.events import (
    filter_by_staff,
    get_field_changes,
    solve_times,
    get_staff_ids,
    get_status_writes,
    select_tickets,
)
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import COMMENTS, HISTORY
from deskmeter.vocabulary import END_OF_TIME, UNSOLVED_STATUSES
from deskmeter.workspace import materialize


def agent_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Count each agent's monthly replies, notes, solves, one-touch solves and solves reopened within a week."""
    desk = open_helpdesk(spark, source)
    comments = desk[COMMENTS].select(
        "ticket_id", col("created").alias("at"), "id", "user_id", "public"
    )
    actions = combine(
        filter_by_staff(desk, comments, COMMENTS),
        get_status_writes(desk[HISTORY], "open", "solved"),
    )
    is_open = col("status") == "open"
    is_solve = col("status") == "solved"
    # Within the same second, comments (null status) sort first and solves last.
    return (
        Timeline.of(
            actions,
            ["ticket_id"],
            ["at", "status"],
            desk.busy_tickets(HISTORY, COMMENTS),
        )
        .distinct()
        .scan(
            replies=running_count(col("public")),
            opened_at=following(when(is_open, col("at"))),
        )
        .rows()
        .where(col("status").isNull() | is_solve)
        .groupBy("user_id", month_start("at").alias("month_start"))
        .agg(
            count_if("public").alias("public_replies"),
            count_if(~col("public")).alias("private_notes"),
            count_if(is_solve).alias("solves"),
            count_if(is_solve & (col("replies") == 1)).alias("one_touch_solves"),
            count_if(is_solve & (seconds_between("at", "opened_at") <= WEEK)).alias(
                "reopened_solves"
            ),
        )
        .join(get_staff_ids(desk), "user_id")
    )


def agent_peak_load(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return each assignee's peak concurrent unsolved tickets, when the peak first occurred, and load at `as_of`."""
    as_of = run_dates.as_of(as_of)
    desk = open_helpdesk(spark, source)
    deltas = materialize(
        compute_unsolved_deltas(desk, "assignee_id").withColumnRenamed(
            "assignee_id", "assignee"
        )
    )
    return (
        Timeline.of(
            deltas,
            ["assignee"],
            ["at"],
            find_hot_keys(deltas, "assignee", to_seconds("at")),
        )
        .scan(load=running_sum(col("change")))
        .rows()
        .groupBy("assignee")
        .agg(
            F.max("load").alias("peak_load"),
            min_by("at", struct(-col("load"), "at")).alias("peak_at"),
            coalesce_zero(
                F.sum(when(col("at") <= timestamp_literal(as_of), col("change")))
            ).alias("current_load"),
        )
    )


def compute_unsolved_deltas(desk: Helpdesk, owner_field: str) -> DataFrame:
    """Return the net `change` in unsolved ticket count per timestamp and value of `owner_field`."""
    unsolved_intervals = (
        build_state_intervals(
            get_field_changes(desk[HISTORY], "status", owner_field),
            desk.busy_tickets(HISTORY),
            timestamp_literal(END_OF_TIME),
        )
        .withColumn(owner_field, col(f"{owner_field}.value"))
        .where(
            col("status.value").isin(*UNSOLVED_STATUSES) & col(owner_field).isNotNull()
        )
    )
    return compute_concurrency_deltas(unsolved_intervals, [owner_field])


def agent_work_sessions(
    spark: SparkSession, source: Source, idle_minutes: int = 30
) -> DataFrame:
    """Sessionize each agent's edits and comments, starting a new session after a gap longer than `idle_minutes`."""
    desk = open_helpdesk(spark, source)
    edits = desk[HISTORY].select("user_id", "ticket_id", col("updated").alias("at"))
    actions = filter_by_staff(
        desk,
        edits.union(desk[COMMENTS].select("user_id", "ticket_id", "created")),
        HISTORY,
        COMMENTS,
    )
    hot_keys = desk.busy_keys("user_id", HISTORY, COMMENTS)
    return (
        with_span_start(actions, "at", "at", hot_keys, idle_minutes * MINUTE)
        .groupBy("user_id", col("span_start").alias("session_start"))
        .agg(
            F.max("at").alias("session_end"),
            count("*").alias("action_count"),
            count_distinct("ticket_id").alias("ticket_count"),
        )
    )


def review_sample(
    spark: SparkSession, source: Source, size: int = 3, seed: int = 0
) -> DataFrame:
    """Return a stratified sample of `size` solved tickets per assignee and month, for quality review.

    Tickets are ranked by a seeded hash of their id, so the sample is deterministic across retries and input orderings.
    """
    desk = open_helpdesk(spark, source)
    stratum_keys = ["assignee_id", "month_start"]
    solved_tickets = (
        select_tickets(desk, "assignee_id")
        .where(col("assignee_id").isNotNull())
        .join(solve_times(desk[HISTORY]), "ticket_id")
        .withColumn("month_start", month_start("solved_at"))
    )
    stratum_sizes = solved_tickets.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    sampled = top_n_per_key(
        solved_tickets,
        stratum_keys,
        [xxhash64(lit(seed), "ticket_id"), "ticket_id"],
        size,
        "draw_number",
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_number", "ticket_id", "stratum_size"
    )
