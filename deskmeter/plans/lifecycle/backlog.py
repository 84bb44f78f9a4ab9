"""Daily snapshots and current aging of the unsolved ticket backlog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    DAY,
    to_utc_date,
    from_seconds,
    timestamp_literal,
    add_seconds,
    to_seconds,
    elapsed_units,
)
from deskmeter.functions.values import coalesce_none_label
from deskmeter.operators.temporal import (
    compute_concurrency_deltas,
    build_state_intervals,
)
from deskmeter.plans.events import (
    get_field_changes,
    first_replies,
    last_write,
    select_tickets,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import COMMENTS, HISTORY
from deskmeter.vocabulary import UNSOLVED_STATUSES

# Maps each band label to its minimum age in days, oldest first.
_AGE_BANDS = {"90+": 90, "30-89": 30, "7-29": 7, "1-6": 1}


def daily_backlog(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count unsolved tickets per group and status at every UTC midnight up to `as_of`.

    Only the start and end day of each interval are shuffled, not the days in between.
    """
    desk = open_helpdesk(spark, source)
    changes = get_field_changes(desk[HISTORY], "status", "group_id")
    unsolved_intervals = (
        build_state_intervals(
            changes,
            desk.busy_tickets(HISTORY),
            add_seconds(timestamp_literal(run_dates.as_of(as_of)), 1),
        )
        .where(col("status.value").isin(*UNSOLVED_STATUSES))
        .select(
            coalesce_none_label("group_id.value").alias("group_id"),
            col("status.value").alias("status"),
            *(ceil(to_seconds(bound) / DAY).alias(bound) for bound in ("start", "end")),
        )
    )
    window = Window.partitionBy("group_id", "status").orderBy("at")
    return (
        compute_concurrency_deltas(unsolved_intervals, ["group_id", "status"])
        .withColumns(
            {
                "ticket_count": F.sum("change").over(window),
                "until": lead("at").over(window),
            }
        )
        .where(col("ticket_count") > 0)
        .withColumn("day", explode(sequence("at", col("until") - 1)))
        .select(
            to_utc_date(from_seconds(col("day") * DAY)).alias("backlog_date"),
            "group_id",
            "status",
            "ticket_count",
        )
    )


def backlog_aging(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Count currently unsolved tickets, and those without a staff reply, by status, priority and age band."""
    desk = open_helpdesk(spark, source)
    unsolved = (
        desk[HISTORY]
        .where(col("field_name").isin("status", "priority"))
        .groupBy("ticket_id")
        .agg(
            *(
                last_write(field)["value"].alias(field)
                for field in ("status", "priority")
            )
        )
        .where(col("status").isin(*UNSOLVED_STATUSES))
    )
    age_days = elapsed_units(
        "created_at", timestamp_literal(run_dates.as_of(as_of)), DAY
    )
    age_band = coalesce(
        *(when(age_days >= min_days, label) for label, min_days in _AGE_BANDS.items()),
        lit("0"),
    )
    return (
        unsolved.join(select_tickets(desk, "created_at"), "ticket_id")
        .join(first_replies(desk, desk[COMMENTS]), "ticket_id", "left")
        .groupBy(
            "status",
            coalesce_none_label("priority").alias("priority"),
            age_band.alias("age_band"),
        )
        .agg(
            count("*").alias("ticket_count"),
            count_if(col("replied_at").isNull()).alias("unanswered_count"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )
