"""Analysis of the factors associated with SLA breaches under each policy."""

from datetime import datetime

import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    dense_rank,
    desc,
    exp,
    explode,
    get,
    lit,
    regexp_extract,
    transform,
    try_divide,
    when,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import to_seconds
from deskmeter.functions.values import coalesce_none_label, coalesce_zero
from deskmeter.models.fitting import build_feature_encoder, categorical_features
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.joins import salted_join
from deskmeter.operators.temporal import as_of_join, combine, change_entry
from deskmeter.operators.timeline import (
    Timeline,
    materialize_if_skewed,
    running_count,
    running_sum,
)
from deskmeter.plans.calendars import get_local_hours
from deskmeter.plans.events import (
    get_field_changes,
    get_field_transitions,
    select_tickets,
)
from deskmeter.plans.schedules.local_time import with_local_hour
from deskmeter.plans.sla.outcomes import compute_outcomes
from deskmeter.plans.teams.agents import compute_unsolved_deltas
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, SLA_EVENTS
from deskmeter.workspace import materialize

_PARTS_OF_DAY = ["night", "morning", "afternoon", "evening"]

# A group's backlog is labelled 'usual' when it is between these multiples of its mean.
_NORMAL_BACKLOG_RANGE = (0.8, 1.2)

# Features have the format '<policy>/<factor>=<level>'.
_POLICY_FEATURE_PATTERN = "(?s)/(.*?)=(.*)"


def sla_breach_drivers(
    spark: SparkSession, source: Source, as_of: datetime | None = None
) -> DataFrame:
    """Return breach statistics per policy, factor and level, over SLA clocks with a final outcome.

    The factors are the metric, priority, channel, group, group backlog, number of prior transfers, local part of the
    day, and whether the schedule was open. All are measured at the clock's start to avoid target leakage. `lift` is
    the ratio of a level's breach rate to its policy's. `odds_ratio` is the level's effect controlling for all other
    factors, estimated by ridge logistic regression. `factor_rank` ranks a policy's factors by the variance of those
    effects across its clocks.
    """
    policy_features = transform(
        "traits", lambda feature: concat_ws("/", "sla_policy_id", feature)
    )
    cells = materialize(
        _build_clock_features(open_helpdesk(spark, source), run_dates.as_of(as_of))
        .groupBy("sla_policy_id", "traits", "label")
        .count()
        .withColumn("traits", policy_features)
    )
    level_stats = (
        cells.select("*", explode("traits").alias("trait"))
        .groupBy("sla_policy_id", "trait")
        .agg(
            F.sum("count").alias("clock_count"),
            F.sum(col("count") * col("label")).alias("breach_count"),
        )
        .join(_fit_log_odds(cells), "trait")
        .withColumn("factor", regexp_extract("trait", _POLICY_FEATURE_PATTERN, 1))
        .withColumn("level", regexp_extract("trait", _POLICY_FEATURE_PATTERN, 2))
    )
    factor_window = Window.partitionBy("sla_policy_id", "factor")
    clock_count = col("clock_count")
    breach_rate = col("breach_count") / col("clock_count")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * clock_count).over(factor_window) / F.sum(clock_count).over(
            factor_window
        )

    rank_window = Window.partitionBy("sla_policy_id").orderBy(desc("spread"), "factor")
    return (
        level_stats.withColumn("effect", col("effect") - weighted_mean(col("effect")))
        .withColumns(
            {
                "spread": weighted_mean(col("effect") ** 2),
                "lift": try_divide(breach_rate, weighted_mean(breach_rate)),
            }
        )
        .select(
            "sla_policy_id",
            dense_rank().over(rank_window).cast("long").alias("factor_rank"),
            "factor",
            "level",
            "clock_count",
            "breach_count",
            breach_rate.alias("breach_rate"),
            "lift",
            exp("effect").alias("odds_ratio"),
        )
    )


def _fit_log_odds(cells: DataFrame) -> DataFrame:
    """Fit a log-odds coefficient per feature. Policies share no features, so one model covers all of them."""
    if cells.isEmpty():
        return cells.sparkSession.createDataFrame([], "trait string, effect double")
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        fitIntercept=False,
        regParam=0.01,
        maxIter=30,
        tol=1e-4,
    )
    encoder, model = (
        Pipeline(stages=[build_feature_encoder(), regression]).fit(cells).stages
    )
    coefficients = pa.table(
        {"trait": encoder.vocabulary, "effect": model.coefficients.toArray()}
    )
    return cells.sparkSession.createDataFrame(coefficients)


def _build_clock_features(helpdesk: Helpdesk, as_of: datetime) -> DataFrame:
    final_outcomes = compute_outcomes(helpdesk, as_of).where(col("outcome") != "active")
    hot_tickets = helpdesk.busy_tickets(HISTORY, SLA_EVENTS)
    group_transitions = (
        get_field_transitions(helpdesk, "group_id")
        .scan(transfers=running_count(col("came_from").isNotNull()))
        .rows()
    )
    changes = combine(
        get_field_changes(helpdesk[HISTORY], "priority", "group_id"),
        materialize_if_skewed(
            group_transitions.select(
                "ticket_id", "at", change_entry(col("transfers")).alias("transfers")
            ),
            hot_tickets,
        ),
    )
    enriched_clocks = as_of_join(
        materialize_if_skewed(final_outcomes, hot_tickets),
        col("sla_start_time"),
        changes,
        hot_tickets,
    ).withColumns(
        {
            "group_id": coalesce_none_label("group_id"),
            "transfers": coalesce_zero("transfers"),
        }
    )
    clocks = materialize(
        salted_join(
            enriched_clocks,
            select_tickets(helpdesk, "channel"),
            ["ticket_id"],
            hot_tickets,
            "left",
        )
    )
    low, high = (bound * col("mean_backlog") for bound in _NORMAL_BACKLOG_RANGE)
    return with_local_hour(
        get_local_hours(helpdesk), _with_backlog(helpdesk, clocks), "sla_start_time"
    ).select(
        "sla_policy_id",
        (col("outcome") == "breached").cast("long").alias("label"),
        categorical_features(
            metric="metric",
            priority="priority",
            channel="channel",
            group="group_id",
            backlog=when(col("backlog") < low, "low")
            .when(col("backlog") > high, "high")
            .otherwise("usual"),
            transfers=when(col("transfers") >= 2, "2+").otherwise(
                col("transfers").cast("string")
            ),
            arrival=get(
                lit(_PARTS_OF_DAY),
                (col("local_hour") * len(_PARTS_OF_DAY) / 24).cast("int"),
            ),
            schedule_open="is_open",
        ),
    )


def _with_backlog(helpdesk: Helpdesk, clocks: DataFrame) -> DataFrame:
    """Add the group's unsolved ticket count at each clock's start, and the mean of that count over the group's clocks."""
    events = materialize(
        combine(
            clocks.withColumn("at", col("sla_start_time")),
            compute_unsolved_deltas(helpdesk, "group_id"),
        )
    )
    hot_groups = find_hot_keys(events, "group_id", to_seconds("at"))
    backlog_timeline = Timeline.of(events, ["group_id"], ["at"], hot_groups).scan(
        backlog=running_sum(col("change"))
    )
    clocks_with_backlog = materialize(
        backlog_timeline.rows().where(col("change").isNull())
    )
    group_means = clocks_with_backlog.groupBy("group_id").agg(
        avg("backlog").alias("mean_backlog")
    )
    return salted_join(clocks_with_backlog, group_means, ["group_id"], hot_groups)
