"""Shared feature encoding, training and persistence helpers for the supervised models."""

import uuid
from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat, floor, lit, pmod

from deskmeter.functions.times import HOUR, to_seconds
from deskmeter.functions.values import coalesce_none_label
from deskmeter.sources.commits import Commit, CommitLog
from deskmeter.workspace import new_checkpoint_path

# CountVectorizer keeps only the `vocabSize` most frequent features, so use the maximum vector size to keep them all.
_MAX_VECTOR_SIZE = 2**31 - 1


def categorical_features(**factors: Column | str) -> Column:
    """Build the `traits` array column, with one 'factor=level' token per factor. Null is treated as its own level."""
    columns = {
        name: col(level) if isinstance(level, str) else level
        for name, level in factors.items()
    }
    tokens = (
        concat(lit(f"{name}="), coalesce_none_label(level.cast("string")))
        for name, level in columns.items()
    )
    return array(*tokens).alias("traits")


def build_feature_encoder(output_col: str = "features") -> CountVectorizer:
    """Build a binary encoder for every feature seen in training, however rare. Scoring ignores unseen features."""
    return CountVectorizer(
        inputCol="traits", outputCol=output_col, binary=True, vocabSize=_MAX_VECTOR_SIZE
    )


def part_of_day(timestamp_col: str, hours: int) -> Column:
    """Return the UTC start hour of the `hours`-long bucket that contains the timestamp."""
    return pmod(floor(to_seconds(timestamp_col) / (hours * HOUR)) * hours, lit(24))


def require_non_empty(training_df: DataFrame, name: str) -> DataFrame:
    """Return `training_df`, or raise a clearer error than Spark ML would if it is empty."""
    if training_df.isEmpty():
        raise ValueError(f"{name} has no rows to learn from")
    return training_df


def load_or_fit_model(
    name: str,
    stages: Sequence[Estimator | Transformer],
    training_df: DataFrame,
    store: str | None,
    refit: bool,
) -> PipelineModel:
    """Load the latest model from `<store>/<name>`, first fitting and saving one if `refit` is set or none exists."""
    spark = training_df.sparkSession
    commit_log = CommitLog(
        spark, f"{store}/{name}" if store else new_checkpoint_path(spark, name)
    )
    latest_commit = commit_log.latest()
    if refit or latest_commit is None:
        model_dir = uuid.uuid4().hex
        Pipeline(stages=list(stages)).fit(require_non_empty(training_df, name)).save(
            f"{commit_log.location}/{model_dir}"
        )
        latest_commit = Commit.after(latest_commit, training_df.schema, model_dir, {})
        commit_log.add(latest_commit)
    return PipelineModel.load(f"{commit_log.location}/{latest_commit.contents}")
