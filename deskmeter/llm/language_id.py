"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Each task pre-aggregates its counts into a language-by-bucket
matrix, so no text is shuffled and a dominant language does not become a hot key. For scoring, the log-probability
matrix is broadcast and multiplied by the sparse n-gram counts of each batch of texts during the scan.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from deskmeter.llm.batches import (
    Batches,
    map_text_slices,
    map_batches,
    find_run_bounds,
    iter_text_slices,
)
from deskmeter.llm.character_ngrams import NGramHasher, has_letter
from deskmeter.llm.corpus import valid_utf8_text

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of n-gram bucket log-probabilities for each of `languages`."""

    ngrams: NGramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return each row's doc_id, the most likely `language` of its full text, and its probability as `score`.

        Text that is null or has no letters is labelled 'und' with a score of 0, as is all text if the model has no
        languages. Ties go to the first language in code point order. Rows are scored independently, so null ids and
        duplicate rows are preserved and empty input returns no rows. Other columns are ignored.
        """
        return docs.select(
            "doc_id", self._guesses(docs.sparkSession).alias("guess")
        ).select("doc_id", "guess.*")

    def keep_languages(
        self, docs: DataFrame, *languages: str, min_score: float = 0.5
    ) -> DataFrame:
        """Filter to rows identified as one of `languages` with a score of at least `min_score`, keeping all columns."""
        prediction = self._guesses(docs.sparkSession)
        return docs.where(
            prediction["language"].isin(*languages) & (prediction["score"] >= min_score)
        )

    def log_joints(self, texts: pa.Array) -> np.ndarray:
        """Return the joint log-likelihoods, log(prior * likelihood), with a row per text and a column per language."""
        joint_log_likelihoods = np.tile(self.log_priors, (len(texts), 1))
        for flat_indices in self.ngrams.cells(texts, np.arange(len(texts))):
            flat_indices, counts = np.unique(flat_indices, return_counts=True)
            rows = flat_indices >> self.ngrams.bits
            buckets = flat_indices & self.ngrams.buckets - 1
            starts = find_run_bounds(rows)[:-1]
            counts = counts.astype(np.float64)
            for language_index, log_probabilities in enumerate(self.log_probabilities):
                joint_log_likelihoods[rows[starts], language_index] += np.add.reduceat(
                    log_probabilities.take(buckets) * counts, starts
                )
        return joint_log_likelihoods

    def _guesses(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast(self)
        prediction_type = "struct<language: string, score: double>"
        return map_text_slices(
            spark,
            valid_utf8_text(),
            lambda texts: broadcast_model.value._guess(texts),
            prediction_type,
        )

    def _guess(self, texts: pa.Array) -> pa.Array:
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            is_scorable = has_letter(texts)
            joint_log_likelihoods = self.log_joints(texts.filter(is_scorable))
            best_indices[is_scorable] = joint_log_likelihoods.argmax(axis=1)
            scores[is_scorable] = 1 / np.exp(
                joint_log_likelihoods - joint_log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["language", "score"])


def train_language_model(
    docs: DataFrame,
    ngrams: NGramHasher = NGramHasher(),
    smoothing: float = 0.1,
    max_model_bytes: int = 256 << 20,
) -> LanguageModel:
    """Train on the full `text` of every row with a non-null `lang`, without sampling or reading other columns.

    Rows whose text is null or has no letters are skipped, duplicate rows are each counted, and empty input produces a
    model with no languages. `smoothing` is added to every count, and n-grams unseen in training do not affect scores.
    Raises ValueError if there are too many languages to fit in `max_model_bytes`; use fewer buckets to fit more.
    """
    labelled = docs.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    ).where(col("lang").isNotNull())
    max_languages = max_model_bytes // (ngrams.buckets * np.float32().nbytes)
    languages = sorted(
        language
        for (language,) in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"more than {max_languages} languages do not fit {max_model_bytes} bytes at {ngrams.buckets} buckets"
        )

    partial_counts = map_batches(
        labelled,
        partial(_count_ngrams, languages=languages, ngrams=ngrams),
        "cell long, count long",
    )
    totals = partial_counts.groupBy("cell").sum("count").toArrow()
    flat_counts, ngram_counts, doc_counts = _allocate_counts(len(languages), ngrams)
    flat_counts[totals[0].to_numpy()] = totals[1].to_numpy()

    trained_indices = np.flatnonzero(doc_counts)
    seen_buckets = ngram_counts.any(axis=0)
    log_probabilities = np.zeros((len(trained_indices), ngrams.buckets), np.float32)
    for row, language_index in enumerate(trained_indices):
        smoothed = ngram_counts[language_index, seen_buckets] + smoothing
        log_probabilities[row, seen_buckets] = np.log(smoothed / smoothed.sum())
    log_priors = np.log(doc_counts[trained_indices] / doc_counts.sum())
    return LanguageModel(
        ngrams,
        tuple(languages[index] for index in trained_indices),
        log_priors,
        log_probabilities,
    )


def _allocate_counts(
    languages: int, ngrams: NGramHasher
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Allocate a flat array and two views of it: n-gram counts by language and bucket, and document counts by language."""
    flat_counts = np.zeros(languages * (ngrams.buckets + 1), np.int64)
    ngram_counts, doc_counts = np.split(flat_counts, [languages * ngrams.buckets])
    return flat_counts, ngram_counts.reshape(languages, ngrams.buckets), doc_counts


def _count_ngrams(
    batches: Batches, languages: list[str], ngrams: NGramHasher
) -> Batches:
    flat_counts, _, doc_counts = _allocate_counts(len(languages), ngrams)
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            valid_rows = batch[text_slice].filter(has_letter(batch["text"][text_slice]))
            language_indices = (
                pc.index_in(valid_rows["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            np.add.at(doc_counts, language_indices, 1)
            for flat_indices in ngrams.cells(valid_rows["text"], language_indices):
                np.add.at(flat_counts, flat_indices, 1)
    for start in range(0, len(flat_counts), ngrams.buckets):
        nonzero_indices = start + np.flatnonzero(
            flat_counts[start : start + ngrams.buckets]
        )
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": flat_counts[nonzero_indices]}
        )
