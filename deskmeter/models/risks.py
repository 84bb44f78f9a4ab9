"""Risk models for first-reply SLA breaches and ticket reopens.

To avoid leakage, all features are looked up as of prediction time, and training ends before the first scored row.
"""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, dayofweek, log1p, when

from deskmeter.dates import run_dates
from deskmeter.functions.times import (
    WEEK,
    to_utc_date,
    timestamp_literal,
    rounded_minutes,
    seconds_between,
)
from deskmeter.models.fitting import (
    load_or_fit_model,
    build_feature_encoder,
    categorical_features,
)
from deskmeter.operators.joins import skew_join, salted_join
from deskmeter.operators.temporal import as_of_join
from deskmeter.operators.timeline import materialize_if_skewed
from deskmeter.plans.events import (
    get_field_changes,
    last_write,
    get_status_writes,
    select_tickets,
)
from deskmeter.plans.sla.outcomes import compute_outcomes
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY, USERS
from deskmeter.vocabulary import FIRST_REPLY
from deskmeter.workspace import materialize


def reply_breach_risk(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    training_end: datetime | None = None,
    as_of: datetime | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the breach probability at start time of each first-reply clock started since `training_end`.

    Only clocks with a final outcome are included.
    """
    as_of = run_dates.as_of(as_of)
    training_end = run_dates.get("training_end", training_end, as_of)
    helpdesk = open_helpdesk(spark, source)
    start_time = col("sla_start_time")
    final_outcomes = compute_outcomes(helpdesk, as_of, [FIRST_REPLY]).where(
        col("outcome") != "active"
    )
    hot_tickets = helpdesk.busy_tickets(HISTORY)
    examples = materialize(
        as_of_join(
            materialize_if_skewed(final_outcomes, hot_tickets),
            start_time,
            get_field_changes(helpdesk[HISTORY], "priority", "group_id"),
            hot_tickets,
        )
        .join(select_tickets(helpdesk, "created_at", "channel"), "ticket_id", "left")
        .select(
            "ticket_id",
            start_time,
            (col("outcome") == "breached").cast("double").alias("label"),
            log1p("target").alias("log_target"),
            log1p(rounded_minutes(start_time, "breach_time")).alias("log_allowed"),
            categorical_features(
                channel=when(col("created_at") <= start_time, col("channel")),
                group="group_id",
                priority="priority",
                policy="sla_policy_id",
                schedule="schedule_id",
                weekday=dayofweek(to_utc_date(start_time)),
                waits_for_opening=rounded_minutes(start_time, "breach_time")
                > col("target"),
            ),
        )
    )
    assembler = VectorAssembler(
        inputCols=["indicators", "log_target", "log_allowed"], outputCol="features"
    )
    is_training = start_time < timestamp_literal(training_end)
    stages = [build_feature_encoder("indicators"), assembler, _build_classifier()]
    model = load_or_fit_model(
        "reply_breach_risk", stages, examples.where(is_training), store, refit
    )
    return model.transform(examples.where(~is_training)).select(
        "ticket_id", start_time, *_label_and_risk_columns("breached")
    )


def reopen_risk(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    training_end: datetime | None = None,
    as_of: datetime | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the probability that each ticket first solved since `training_end` is reopened within a week.

    A solve is used only if its one-week label window has closed: by `training_end` for training, `as_of` for scoring.
    """
    as_of = run_dates.as_of(as_of)
    training_end = run_dates.get("training_end", training_end, as_of)
    week = timedelta(seconds=WEEK)
    solved_at = col("solved_at")
    examples = materialize(
        _build_first_solve_features(open_helpdesk(spark, source)).where(
            solved_at < timestamp_literal(as_of - week)
        )
    )
    training_df = examples.where(solved_at < timestamp_literal(training_end - week))
    model = load_or_fit_model(
        "reopen_risk",
        [build_feature_encoder(), _build_classifier()],
        training_df,
        store,
        refit,
    )
    predictions = model.transform(
        examples.where(solved_at >= timestamp_literal(training_end))
    )
    return predictions.select(
        "ticket_id", solved_at, *_label_and_risk_columns("reopened")
    )


def _build_first_solve_features(helpdesk: Helpdesk) -> DataFrame:
    first_solves = (
        get_status_writes(helpdesk[HISTORY], "solved")
        .groupBy("ticket_id")
        .agg(F.min("at").alias("solved_at"))
    )
    first_solves = first_solves.join(select_tickets(helpdesk, "channel"), "ticket_id")
    field_updates = (
        helpdesk[HISTORY]
        .where(col("field_name").isin("status", "group_id"))
        .drop("synced_at")
    )
    hot_tickets = helpdesk.busy_tickets(HISTORY)
    seconds_since_solve = seconds_between("solved_at", "updated")
    status = when(col("field_name") == "status", col("value"))
    labelled_solves = materialize(
        salted_join(
            hot_tickets.without_mass_copies(field_updates),
            first_solves,
            ["ticket_id"],
            hot_tickets,
        )
        .groupBy(*first_solves.columns)
        .agg(
            (count_if((status == "open") & seconds_since_solve.between(1, WEEK)) > 0)
            .cast("double")
            .alias("label"),
            last_write("group_id", among=seconds_since_solve <= 0)["value"].alias(
                "group_id"
            ),
            last_write("status", among=seconds_since_solve < 0)["value"].alias(
                "solved_from"
            ),
            F.min(
                when((status == "solved") & (seconds_since_solve == 0), col("user_id"))
            ).alias("solver"),
        )
    )
    return skew_join(
        labelled_solves,
        helpdesk[USERS].withColumnRenamed("id", "solver"),
        "solver",
        "left",
    ).select(
        "ticket_id",
        "solved_at",
        "label",
        categorical_features(
            channel="channel",
            group="group_id",
            solved_from="solved_from",
            solver_role="role",
        ),
    )


def _build_classifier() -> LogisticRegression:
    return LogisticRegression(family="binomial", regParam=0.01, maxIter=25, tol=1e-4)


def _label_and_risk_columns(label_alias: str) -> list[Column]:
    return [
        col("label").cast("boolean").alias(label_alias),
        vector_to_array("probability")[1].alias("risk"),
    ]
