"""Tests for toxicity scoring: held-out accuracy and noisy-OR model properties. The insults are made-up words."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskmeter.llm import noisy_or
from deskmeter.llm.reports import toxicity_scores
from deskmeter.llm.toxicity import NON_TOXIC_THRESHOLD, train_toxicity
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text

pytestmark = pytest.mark.overlap

LABELS_SCHEMA = "doc_id long, toxic int"


def _create_labelled_data(spark):
    """Return document and label DataFrames in which every fifth generated document has one toxic sentence."""
    rng, rows = random.Random(8), []
    for doc_id in range(100, 400):
        sentences = [
            generate_text(rng.randrange(10**6), 6) for _ in range(rng.randint(1, 12))
        ]
        if doc_id % 5 == 0:
            sentences[rng.randrange(len(sentences))] += rng.choice(
                [" gronk", " Blorfhead"]
            )
        rows.append((doc_id, ". ".join(sentences)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows] + [
        (1, 1),
        (4, None),
        (None, 1),
        (999, 1),
        (100, 1),
    ]
    return documents(spark, rows + edge_case_rows()), create_df(
        spark, labels, LABELS_SCHEMA
    )


def test_learns_toxic_sentences_from_document_labels(spark):
    model = train_toxicity(*_create_labelled_data(spark))
    filler = ". ".join(generate_text(seed, 6) for seed in range(300))
    texts = [
        f"\U0001f600 {filler}. What a GRONK!! \n{filler}",
        "Fine.\n(blorfhead,you)",
        filler,
    ]
    scored_rows = sorted(
        collect_rows(model.score(documents(spark, list(enumerate(texts)))))
    )
    toxic_sentences = [
        [texts[doc_id][span.start : span.end] for span in spans]
        for doc_id, _, spans in scored_rows
    ]
    assert toxic_sentences == [["What a GRONK!!"], ["(blorfhead,you)"], []]
    assert [score >= 0.7 for _, score, _ in scored_rows] == [True, True, False]

    sentences = ["w1 w2.", "A gronky one.", "And w3."]
    scores = dict(
        row[:2]
        for row in collect_rows(
            model.score(
                documents(spark, [*enumerate(sentences), (9, " ".join(sentences))])
            )
        )
    )
    assert 1 - scores[9] == pytest.approx(
        math.prod(1 - scores[doc_id] for doc_id in range(3)) * math.exp(2 * model.leak)
    )

    docs_df = documents(spark, [*edge_case_rows(), (50, "gronk")])
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in collect_rows(filtered_df)) == Counter(
        edge_case_rows()
    )
    assert collect_rows(model.score(documents(spark, [(1, None)]))) == [(1, 0.0, [])]
    assert not collect_rows(model.score(documents(spark, [])))


def _reference_score(model, text):
    weights = dict(zip(model.features.to_pylist(), model.weights))
    non_toxic_prob = math.exp(-model.leak)
    for sentence in re.split(r"[.!?\n]", text.lower()):
        words = set(re.findall(r"\w+", sentence))
        features = words | {
            f"{word[:length]}-"
            for word in words
            for length in range(4, min(len(word), 7) + 1)
        }
        odds = math.exp(
            model.bias + sum(weights.get(feature, 0) for feature in features)
        )
        toxic_prob = 1 - (1 + math.exp(model.bias)) / (1 + odds)
        non_toxic_prob *= 1 - toxic_prob * (toxic_prob >= NON_TOXIC_THRESHOLD)
    return 1 - non_toxic_prob


def test_scores_match_reference_and_ignore_non_toxic_sentences(spark):
    docs_df, labels_df = _create_labelled_data(spark)
    model = train_toxicity(docs_df, labels_df)
    non_toxic_text = "The sky is blue. " * 50_000
    texts = [
        "The sky is blue.",
        non_toxic_text * 2,
        f"{non_toxic_text}You gronk. {non_toxic_text}",
    ]
    texts += [row.text for row in docs_df.where("doc_id >= 100").collect()]
    scored_rows = sorted(
        collect_rows(model.score(documents(spark, list(enumerate(texts)))))
    )
    assert [row[1] for row in scored_rows] == pytest.approx(
        [_reference_score(model, text) for text in texts]
    )
    assert scored_rows[0][1] == scored_rows[1][1] < 0.1 and scored_rows[2][1] > 0.7
    assert [texts[2][span.start : span.end] for span in scored_rows[2][2]] == [
        "You gronk."
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    has_feature = rng.random((30, 5)) < 0.3
    bag_ids = rng.integers(8, size=30)
    labels = rng.integers(2, size=9)

    def loss(parameters):
        *weights, bias, log_leak = parameters
        instance_negative_probs = (1 + np.exp(bias)) / (
            1 + np.exp(bias + has_feature @ weights)
        )
        bag_negative_probs = np.exp(-np.exp(log_leak)) * np.array(
            [instance_negative_probs[bag_ids == bag].prod() for bag in range(9)]
        )
        return -np.log(
            np.where(labels, 1 - bag_negative_probs, bag_negative_probs)
        ).sum()

    test_point = np.append(3 * rng.random(5), [-2, -3])
    numerical_gradient = [
        (loss(test_point + step) - loss(test_point - step)) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    bags = noisy_or.Bags(9, bag_ids, *np.nonzero(has_feature))
    assert noisy_or.compute_gradient(bags, labels, test_point) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    "bound", [{"max_documents": 0}, {"max_bytes": 10}], ids=["documents", "bytes"]
)
def test_empty_training_sample_yields_zero_scores(spark, bound):
    docs_df, labels_df = _create_labelled_data(spark)
    assert {
        row[1]
        for row in collect_rows(
            train_toxicity(docs_df, labels_df, **bound).score(docs_df)
        )
    } == {0.0}


def test_held_out_precision_and_recall_on_sample_corpus(spark, sample_data):
    scores = toxicity_scores(spark, str(sample_data / "sf0.1")).toArrow().to_pandas()
    assert (
        len(scores)
        == pq.read_metadata(sample_data / "sf0.1/documents.parquet").num_rows
    )
    held_out = scores[scores.held_out].merge(
        pq.read_table(sample_data / "sf0.1/labels.parquet").to_pandas()
    )
    assert (
        held_out.toxic[held_out.predicted == 1].mean() >= 0.9
        and held_out.predicted[held_out.toxic == 1].mean() >= 0.75
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_data, tmp_path):
    corpus_dir = sample_data / "sf0.001"
    baseline = toxicity_scores(spark, str(corpus_dir)).toArrow().sort_by("doc_id")
    held_out_ids = set(baseline.filter(baseline["held_out"])["doc_id"].to_pylist())
    labels = pq.read_table(corpus_dir / "labels.parquet").to_pylist()
    flipped_labels = [
        row | {"toxic": row["toxic"] ^ (row["doc_id"] in held_out_ids)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(corpus_dir / "documents.parquet")
    assert (
        toxicity_scores(spark, str(tmp_path))
        .toArrow()
        .sort_by("doc_id")
        .equals(baseline)
    )
