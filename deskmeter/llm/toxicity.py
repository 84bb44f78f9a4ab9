"""Toxicity classification with multiple-instance learning.

A logistic model scores each sentence, and the document score is the noisy-OR of its sentence scores, so a document is
toxic if any sentence is. Training needs only document-level labels, yet the model can locate the toxic sentences. A
long document does not dilute one toxic sentence, and non-toxic sentences do not accumulate into a high score.

Training uses a bounded sample. Spark selects the features that are significantly more frequent in toxic documents, and
only sentences containing one are collected to the driver, as feature indices. Scoring is map-only, with no shuffle.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    log,
    octet_length,
    try_divide,
    xxhash64,
)

from deskmeter.llm import noisy_or
from deskmeter.llm.batches import (
    Batches,
    map_text_slices,
    map_batches,
    iter_text_slices,
)
from deskmeter.llm.corpus import valid_utf8_text
from deskmeter.llm.sentences import Sentences, distinct_pairs
from deskmeter.operators.joins import broadcast_if_small
from deskmeter.workspace import materialize_and_aggregate, materialize_as_table

DEFAULT_THRESHOLD = 0.7

# Minimum likelihood-ratio statistic for a feature to be selected (significance level 0.01).
_MIN_LIKELIHOOD_RATIO_STATISTIC = 6.63

# Sentences with a toxicity probability below this threshold are excluded from the document score.
NON_TOXIC_THRESHOLD = 0.01

_SCORES_SCHEMA = "struct<score: double, offending: array<struct<start: long, end: long, score: double>>>"
_FEATURE_BAG_SCHEMA = (
    "struct<sentence_count: long, found: array<struct<sentence: long, feature: long>>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model: sentence `features`, their `weights`, and the `bias` and `leak` terms of `noisy_or`."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    leak: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Return doc_id, `score` and the `offending` sentence spans (start, end, score) for each row.

        Span offsets are in code points. The score depends only on the full text. It is 0 for null or empty text and
        does not vary with the number of non-toxic sentences. Rows are scored independently, so null ids and duplicates
        are preserved and empty input gives empty output. Other columns are ignored.
        """
        scores = self._scores(docs.sparkSession, sentence_threshold)
        return docs.select("doc_id", scores.alias("scores")).select(
            "doc_id", "scores.*"
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = DEFAULT_THRESHOLD
    ) -> DataFrame:
        """Return the rows whose `score` is below `threshold`, with all columns. Null and empty texts are kept."""
        return docs.where(self._scores(docs.sparkSession, 1.0)["score"] < threshold)

    def _scores(self, spark: SparkSession, sentence_threshold: float) -> Column:
        return map_text_slices(
            spark,
            valid_utf8_text(),
            partial(self._score_texts, least=sentence_threshold),
            _SCORES_SCHEMA,
        )

    def _score_texts(self, texts: pa.Array, least: float) -> pa.Array:
        sentences = Sentences(texts)
        bags = sentences.bags(self.features)
        hazards = noisy_or.compute_hazards(
            bags.logits(self.weights, self.bias), self.bias
        )
        probabilities = noisy_or.chance(hazards)
        leaks = self.leak * (pc.binary_length(texts).to_numpy() > 0)
        scores = noisy_or.chance(
            leaks + bags.totals(hazards * (probabilities >= NON_TOXIC_THRESHOLD))
        )
        toxic_indices = np.flatnonzero(probabilities >= least)
        starts = sentences.starts()[toxic_indices].astype(np.int64)
        lengths = pc.utf8_length(
            pc.utf8_rtrim_whitespace(sentences.texts.take(toxic_indices))
        ).to_numpy()
        spans = pa.StructArray.from_arrays(
            [starts, starts + lengths, probabilities[toxic_indices]],
            ["start", "end", "score"],
        )
        spans_by_doc = _group_by_document(spans, bags.bag_of[toxic_indices], bags.count)
        return pa.StructArray.from_arrays(
            [scores, spans_by_doc], ["score", "offending"]
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 128 << 20,
    penalty: float = 0.03,
) -> ToxicityModel:
    """Train a model from `labels` (doc_id, toxic 0 or 1), sampling at most `max_documents` and `max_bytes` of text.

    Sampling uses a hash of the id, so it is deterministic. Null labels and labels with no matching document are
    ignored. Texts are deduplicated and treated as toxic if any duplicate is labelled toxic. If the sample has no toxic
    examples, every score is 0.
    """
    sample = _sample_training_data(docs, labels, max_documents, max_bytes)
    features = _select_features(sample)
    bag = map_text_slices(
        docs.sparkSession,
        col("text"),
        partial(_build_feature_bags, features=features),
        _FEATURE_BAG_SCHEMA,
    )
    table = (
        sample.select("draw", "toxic", bag.alias("bag"))
        .toArrow()
        .sort_by("draw")
        .flatten()
    )
    toxic = table["toxic"].to_numpy()
    if not toxic.any():
        return ToxicityModel(features, np.zeros(len(features)), 0.0, 0.0)

    matches = table["bag.found"].combine_chunks()
    sentence_ids, feature_ids = (
        matches.values.field(name).to_numpy() for name in ("sentence", "feature")
    )
    keys, instances = np.unique(
        matches.value_parent_indices().to_numpy() << 32 | sentence_ids,
        return_inverse=True,
    )
    bags = noisy_or.Bags(len(toxic), keys >> 32, instances, feature_ids)
    # Initialize the bias as if every sentence were equally likely to be toxic.
    initial_bias = np.log(
        (toxic.sum() + 0.5) / (pc.sum(table["bag.sentence_count"]).as_py() + 1)
    )
    weights, bias, leak = noisy_or.fit(
        bags, toxic, len(features), penalty, initial_bias
    )
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], bias, leak)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return a deduplicated sample of (text, toxic) rows, with the sampling hash in `draw`."""
    sampled_labels = (
        labels.where(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).cast("int").alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    sample = materialize_as_table(
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast_if_small(sampled_labels, max_documents), "doc_id")
        .where(octet_length("text").between(1, max_bytes))
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"), F.min("draw").alias("draw"))
    )
    sizes = (
        sample.select("draw", octet_length("text").alias("bytes"))
        .toArrow()
        .sort_by("draw")
    )
    excess_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["bytes"].to_numpy()) > max_bytes
    ]
    return (
        sample.where(col("draw") < int(excess_hashes[0]))
        if len(excess_hashes)
        else sample
    )


def _select_features(sample: DataFrame) -> pa.Array:
    """Select the features that are significantly overrepresented in toxic documents, using a likelihood-ratio test."""
    counts, toxic_rate = materialize_and_aggregate(
        map_batches(
            sample, _count_features, "feature string, documents long, toxic long"
        )
        .groupBy("feature")
        .agg(F.sum("documents").alias("documents"), F.sum("toxic").alias("toxic")),
        try_divide(F.sum("toxic"), F.sum("documents")),
    )
    if toxic_rate is None or not 0 < toxic_rate < 1:
        return pa.array([], pa.string())
    doc_count = col("documents")
    toxic_count = col("toxic")
    g_statistic = sum(
        2 * observed * log(greatest(observed, lit(1)) / (doc_count * expected_rate))
        for observed, expected_rate in (
            (toxic_count, toxic_rate),
            (doc_count - toxic_count, 1 - toxic_rate),
        )
    )
    selected = counts.where(
        (toxic_count > doc_count * toxic_rate)
        & (g_statistic >= _MIN_LIKELIHOOD_RATIO_STATISTIC)
    ).select("feature")
    return selected.toArrow().sort_by("feature")["feature"].combine_chunks()


def _count_features(batches: Batches) -> Batches:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            sentences = Sentences(batch["text"][text_slice])
            features = sentences.all_features()
            bags = sentences.bags(features)
            doc_indices, feature_ids = distinct_pairs(
                bags.bag_of[bags.instances], bags.features
            )
            toxic_feature_ids = feature_ids[
                batch["toxic"][text_slice].to_numpy()[doc_indices] == 1
            ]
            counts = [
                np.bincount(ids, minlength=len(features))
                for ids in (feature_ids, toxic_feature_ids)
            ]
            yield pa.record_batch(
                [features, *counts], ["feature", "documents", "toxic"]
            )


def _build_feature_bags(texts: pa.Array, features: pa.Array) -> pa.Array:
    bags = Sentences(texts).bags(features)
    pairs = pa.StructArray.from_arrays(
        [bags.instances, bags.features], ["sentence", "feature"]
    )
    pairs_by_doc = _group_by_document(pairs, bags.bag_of[bags.instances], bags.count)
    sentence_counts = np.bincount(bags.bag_of, minlength=bags.count)
    return pa.StructArray.from_arrays(
        [sentence_counts, pairs_by_doc], ["sentence_count", "found"]
    )


def _group_by_document(
    values: pa.Array, doc_indices: np.ndarray, doc_count: int
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(doc_count + 1)), values
    )
