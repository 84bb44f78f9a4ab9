"""Estimate the agents each group needs per hour of the week, using the Erlang C queueing formula."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    timestamp_literal,
    to_seconds,
)
from deskmeter.functions.values import coalesce_none_label, coalesce_zero
from deskmeter.operators.ranking import first_per_key
from deskmeter.plans.calendars import get_local_hours
from deskmeter.plans.sla.due_times import with_elapsed_seconds
from deskmeter.plans.sla.horizons import build_schedule_profiles
from deskmeter.plans.sla.outcomes import get_clocks_with_fulfilment
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.vocabulary import REPLY_METRICS
from deskmeter.workspace import materialize

_SLOT_KEY = ["group_id", "time_zone", "local_weekday", "local_hour"]

# Upper bound on spare agents, in multiples of sqrt(load). At this level the queueing probability is below 1e-12.
_MAX_SPARE_AGENTS = 10


def staffing_needs(
    spark: SparkSession,
    source: Source,
    as_of: datetime | None = None,
    handling_minutes: float = 15.0,
    goal: float = 0.9,
) -> DataFrame:
    """Return the minimum agents needed to meet the service level `goal`, per group, time zone and local hour.

    Each reply SLA clock counts as one request. Requests that arrive outside business hours are assigned to the next
    opening time; for calendar-time clocks, that wait is deducted from the target. Requests with no time remaining are
    counted in `missed_while_closed`. They add to the load and lower `expected_attainment`, but are excluded from `goal`
    because no staffing level can meet their target. Requests without a valid schedule are reported in UTC under the
    time zone '(none)'. Every reply is assumed to take `handling_minutes`. Weekday 0 is Sunday.
    """
    if not 0 < goal < 1:
        raise ValueError("goal must lie strictly between 0 and 1")
    demand = materialize(
        _aggregate_demand(open_helpdesk(spark, source), run_dates.as_of(as_of))
    )
    weeks = demand.agg(
        greatest((F.max("last_seen") - F.min("first_seen")) / WEEK, lit(1.0))
    ).scalar()
    load = col("load")
    agents = col("agents_needed")
    requests = col("requests")
    max_agents = ceil(load + _MAX_SPARE_AGENTS * (sqrt(load) + 1))
    minutes_left = col("minutes_left")
    service_level = 1 - queueing_probability(agents, load) * exp(
        (load - agents) * minutes_left / handling_minutes
    )
    attainable, on_time = (
        coalesce_zero(F.sum(when(minutes_left > 0, requests * rate)))
        for rate in (1, service_level)
    )
    candidates = (
        demand.withColumn(
            "requests_per_hour", F.sum(requests).over(Window.partitionBy(*_SLOT_KEY))
        )
        .withColumn("requests_per_hour", col("requests_per_hour") / weeks)
        .withColumn("load", col("requests_per_hour") * handling_minutes * MINUTE / HOUR)
        .withColumn("agents_needed", explode(sequence(floor(load) + 1, max_agents)))
        .groupBy(*_SLOT_KEY, "requests_per_hour", "agents_needed")
        .agg(
            F.sum(requests).alias("request_count"),
            (F.sum(requests) - attainable).alias("missed_while_closed"),
            (on_time / F.sum(requests)).alias("expected_attainment"),
            try_divide(F.sum("achieved"), F.sum("decided")).alias(
                "observed_attainment"
            ),
            (on_time >= goal * attainable).alias("meets_goal"),
        )
    )
    return first_per_key(
        candidates.where("meets_goal").drop("meets_goal"), _SLOT_KEY, [agents]
    )


def queueing_probability(agents: Column, load: Column) -> Column:
    """Return the Erlang C probability that all `agents` are busy, given an offered `load` in erlangs."""
    erlang_b = aggregate(
        sequence(lit(1), agents), lit(1.0), lambda acc, n: load * acc / (n + load * acc)
    )
    return agents * erlang_b / (agents - load * (1 - erlang_b))


def _aggregate_demand(helpdesk: Helpdesk, as_of: datetime) -> DataFrame:
    """Count requests by time slot and by the whole minutes of SLA target remaining when work can first start."""
    clocks = get_clocks_with_fulfilment(helpdesk, REPLY_METRICS, ["group_id"])
    clocks = with_elapsed_seconds(
        helpdesk,
        clocks,
        coalesce("fulfilled_at", timestamp_literal(as_of)),
        REPLY_METRICS,
    )
    hours = get_local_hours(helpdesk)
    started_at = to_seconds("sla_applied_at")
    clocks = hours.instant_reaching(
        hours.open_before(clocks, started_at, "open"),
        col("open") + 1,
        "first_second_ends",
    )
    work_start = coalesce(col("first_second_ends") - 1, started_at)
    clocks = hours.local_time(clocks, work_start, "local").join(
        build_schedule_profiles(helpdesk), "schedule_id", "left"
    )

    local_time = coalesce("local", work_start)
    wait_minutes = when(col("business_hours"), 0).otherwise(
        floor((work_start - started_at) / MINUTE)
    )
    is_fulfilled = col("fulfilled_at").isNotNull()
    is_breached = col("used_seconds") > col("target") * MINUTE
    return clocks.groupBy(
        coalesce_none_label("group_id").alias("group_id"),
        coalesce_none_label(when(col("local").isNotNull(), col("time_zone"))).alias(
            "time_zone"
        ),
        floor(pmod(local_time, lit(WEEK)) / DAY).alias("local_weekday"),
        floor(pmod(local_time, lit(DAY)) / HOUR).alias("local_hour"),
        greatest(col("target") - wait_minutes, lit(0)).alias("minutes_left"),
    ).agg(
        count("*").alias("requests"),
        count_if(is_fulfilled & ~is_breached).alias("achieved"),
        count_if(is_breached | (is_fulfilled & ~is_breached)).alias("decided"),
        F.min(started_at).alias("first_seen"),
        F.max(started_at).alias("last_seen"),
    )
