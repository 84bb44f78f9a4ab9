"""Triage models that predict a ticket's group and resolution time from features known at creation."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array_union,
    coalesce,
    col,
    dayofweek,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    lower,
    regexp_extract_all,
)

from deskmeter.dates import run_dates
from deskmeter.functions.times import to_utc_date, timestamp_literal, rounded_minutes
from deskmeter.models.fitting import (
    part_of_day,
    load_or_fit_model,
    build_feature_encoder,
    categorical_features,
)
from deskmeter.operators.ranking import first_per_key
from deskmeter.operators.temporal import as_of_join
from deskmeter.plans.events import (
    get_field_changes,
    get_field_writes,
    solve_times,
    select_tickets,
)
from deskmeter.sources.helpdesk import Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.vocabulary import STATE_FIELDS
from deskmeter.workspace import materialize

# Hash buckets per distinct word, chosen to keep feature hashing collisions rare.
_FEATURES_PER_WORD = 8


def group_routing(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    training_end: datetime | None = None,
    refit: bool = True,
    max_features: int = 1 << 20,
) -> DataFrame:
    """Return the predicted and the actual first group of each ticket created since `training_end`.

    Predictions use the subject and channel. `max_features` caps the model size, in weights per group. No words are
    dropped, but hash collisions increase once the vocabulary exceeds an eighth of `max_features`.
    """
    training_end = run_dates.get("training_end", training_end)
    helpdesk = open_helpdesk(spark, source)
    first_groups = first_per_key(
        get_field_writes(helpdesk[HISTORY], "group_id").dropna(),
        ["ticket_id"],
        ["at", "group_id"],
    )
    words = regexp_extract_all(
        lower(coalesce("subject", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    examples = materialize(
        select_tickets(
            helpdesk,
            "created_at",
            array_union(categorical_features(channel="channel"), words).alias("traits"),
        )
        .join(first_groups, "ticket_id")
        .withColumnRenamed("group_id", "actual_group")
    )
    is_training = col("created_at") < timestamp_literal(training_end)
    label_indexer = StringIndexer(inputCol="taught_group", outputCol="label")
    train_df = examples.where(is_training).withColumnRenamed(
        "actual_group", "taught_group"
    )
    vocab_size = (
        train_df.select(explode("traits").alias("word"))
        .agg(approx_count_distinct("word"))
        .first()[0]
    )
    num_features = min(_FEATURES_PER_WORD * vocab_size + 1, max_features)
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=num_features
    )
    stages = [label_indexer, hashing_tf, NaiveBayes(smoothing=0.1)]
    model = load_or_fit_model("group_routing", stages, train_df, store, refit)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_group",
        labels=model.stages[0].labels,
    )
    predictions = label_decoder.transform(model.transform(examples.where(~is_training)))
    return predictions.select("ticket_id", "actual_group", "predicted_group")


def resolution_time_estimate(
    spark: SparkSession,
    source: Source,
    store: str | None = None,
    training_end: datetime | None = None,
    refit: bool = True,
) -> DataFrame:
    """Predict the calendar minutes to first solve for each solved ticket created since `training_end`.

    The label is log-transformed because durations span orders of magnitude.
    """
    training_end = run_dates.get("training_end", training_end)
    helpdesk = open_helpdesk(spark, source)
    solved = select_tickets(helpdesk, "created_at", "channel").join(
        solve_times(helpdesk[HISTORY]).drop("solved_at"), "ticket_id"
    )
    changes = get_field_changes(helpdesk[HISTORY], *STATE_FIELDS)
    examples = materialize(
        as_of_join(
            solved, col("created_at"), changes, helpdesk.busy_tickets(HISTORY)
        ).select(
            "ticket_id",
            "created_at",
            "first_solved_at",
            rounded_minutes("created_at", "first_solved_at").alias("actual_minutes"),
            categorical_features(
                channel="channel",
                group="group_id",
                priority="priority",
                status="status",
                assigned=col("assignee_id").isNotNull(),
                weekday=dayofweek(to_utc_date("created_at")),
                hour=part_of_day("created_at", 4),
            ),
        )
    )
    is_solved_before_cutoff = greatest(
        "created_at", "first_solved_at"
    ) < timestamp_literal(training_end)
    train_df = examples.where(is_solved_before_cutoff).withColumn(
        "label", log1p("actual_minutes")
    )
    stages = [build_feature_encoder(), LinearRegression(regParam=0.1)]
    model = load_or_fit_model("resolution_time", stages, train_df, store, refit)
    return model.transform(
        examples.where(col("created_at") >= timestamp_literal(training_end))
    ).select(
        "ticket_id",
        "actual_minutes",
        expm1(greatest("prediction", lit(0.0))).alias("predicted_minutes"),
    )
