"""Test language identification against a reference naive Bayes and on held-out data. The short texts are synthetic."""

import math
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from deskmeter.llm import reports
from deskmeter.llm.character_ngrams import NGramHasher
from deskmeter.llm.language_id import train_language_model
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import edge_case_rows, generate_text, with_conflicting_columns

pytestmark = pytest.mark.overlap

LABELLED_SCHEMA = "doc_id long, text string, lang string"
TRAINING_ROWS = [
    (1, "The weather is fine today, and the children are playing outside.", "en"),
    (2, "Where is the nearest station? It is over there.", "en"),
    (2, "Where is the nearest station? It is over there.", "en"),
    (3, "Das Wetter ist heute schön, und die Kinder spielen draußen.", "de"),
    (4, "Сегодня хорошая погода, и дети играют на улице.", "ru"),
    (None, "今天天气很好，孩子们在外面玩。", "zh"),
    (6, "This one has no label.", None),
    (7, "12 + 30 = 42", "digits"),
    (8, None, "nothing"),
]


def _hash_ngrams(text, ngrams=NGramHasher()):
    letters = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
        for char in text
    )
    normalized = f" {' '.join(letters.split())} "
    bucket_counts = Counter()
    for start in range(len(normalized)):
        hash_value = 0
        for char in normalized[start : start + ngrams.longest]:
            hash_value = (
                (hash_value ^ hash_value >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
            )
            bucket_counts[hash_value >> 32 - ngrams.bits] += 1
    return bucket_counts


def _reference_prediction(text):
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0
    valid_rows = [
        (train_text, lang)
        for _, train_text, lang in TRAINING_ROWS
        if lang and any(map(str.isalpha, train_text or ""))
    ]
    doc_counts = Counter(lang for _, lang in valid_rows)
    ngram_counts = {}
    for train_text, lang in valid_rows:
        ngram_counts.setdefault(lang, Counter()).update(_hash_ngrams(train_text))
    vocabulary = set().union(*ngram_counts.values())
    features = _hash_ngrams(text)
    log_joints = {}
    for lang in sorted(ngram_counts):
        smoothed_total = ngram_counts[lang].total() + 0.1 * len(vocabulary)
        log_likelihood = sum(
            features[bucket]
            * math.log((ngram_counts[lang][bucket] + 0.1) / smoothed_total)
            for bucket in vocabulary
        )
        log_joints[lang] = math.log(doc_counts[lang] / len(valid_rows)) + log_likelihood
    best_lang = max(log_joints, key=log_joints.get)
    return best_lang, 1 / sum(
        math.exp(log_joint - log_joints[best_lang]) for log_joint in log_joints.values()
    )


def test_counts_each_ngram_once_in_long_and_short_texts():
    texts = ["a", generate_text(1, 40_000), "İß, é́ — \U0001d400!", "x" * 32_766, "Ab"]
    ngrams = NGramHasher(5, 12)
    cell_counts = Counter(
        np.concatenate(
            list(ngrams.cells(pa.array(["skipped", *texts])[1:], np.arange(5)))
        ).tolist()
    )
    expected = [_hash_ngrams(text, ngrams) for text in texts]
    assert cell_counts == {
        row * 4096 + bucket: n
        for row, bucket_counts in enumerate(expected)
        for bucket, n in bucket_counts.items()
    }


def test_matches_reference_naive_bayes_on_edge_cases(spark):
    model = train_language_model(
        with_conflicting_columns(
            create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA).repartition(3)
        )
    )
    texts = ["the", "die Kinder", "дети", "孩子", "is", "e", "42!", "́", "ქართული"]
    rows = [*edge_case_rows(), *((100 + i, text, None) for i, text in enumerate(texts))]
    actual = sorted(
        collect_rows(
            model.identify(
                with_conflicting_columns(create_df(spark, rows, LABELLED_SCHEMA))
            )
        ),
        key=str,
    )
    expected = sorted(
        ((doc_id, *_reference_prediction(text)) for doc_id, text, _ in rows), key=str
    )
    assert model.languages == ("de", "en", "ru", "zh")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], abs=1e-4
    )


def test_held_out_accuracy_without_label_leakage(spark, sample_data, tmp_path):
    corpus_dir = sample_data / "sf0.01"
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(corpus_dir / "documents.parquet").to_pylist()
    }
    predictions = reports.document_languages(spark, str(corpus_dir)).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.95
    )

    is_held_out = col("doc_id").isin(
        [row.doc_id for row in predictions if row.held_out]
    )
    docs_df = spark.read.parquet(str(corpus_dir / "documents.parquet"))
    mislabelled_df = docs_df.withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    rerun_predictions = reports.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row[:3] for row in rerun_predictions) == sorted(
        row[:3] for row in predictions
    )


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = create_df(spark, [(1, "same", "nn"), (2, "same", "nb")], LABELLED_SCHEMA)
    assert collect_rows(train_language_model(docs_df).identify(docs_df)) == [
        (1, "nb", 0.5),
        (2, "nb", 0.5),
    ]


def test_empty_input(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    docs_df = create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    assert {
        row[1:]
        for row in collect_rows(train_language_model(empty_df).identify(docs_df))
    } == {("und", 0.0)}
    assert not train_language_model(docs_df).identify(empty_df).collect()


def test_language_filter_preserves_all_columns(spark):
    docs_df = with_conflicting_columns(create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA))
    filtered_df = train_language_model(docs_df).keep_languages(docs_df, "de", "ru")
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [3, 4]


def test_raises_when_model_exceeds_size_limit(spark):
    docs_df = create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    with pytest.raises(ValueError, match="more than 2 languages"):
        train_language_model(docs_df, max_model_bytes=2 << 20)
    assert (
        train_language_model(
            docs_df, NGramHasher(bits=16), max_model_bytes=2 << 20
        ).log_probabilities.nbytes
        <= 2 << 20
    )
