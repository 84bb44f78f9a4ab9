"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from deskmeter.llm.chosen_path import assign_leaves, compute_tree_count
from deskmeter.llm.confirming import verify_candidate_links
from deskmeter.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from deskmeter.llm.reports import near_duplicates
from deskmeter.llm.shingles import (
    hash_shingles,
    compute_minhash_signature,
    find_similar_sets,
)
from deskmeter.operators.hot_keys import HOT_KEY_ROWS_SETTING
from deskmeter.operators.joins import BROADCAST_ROWS_SETTING
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text, words
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap


def _shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(1, len(tokens) - 4))}
        if tokens
        else set()
    )


def _brute_force(rows):
    shingle_sets = {doc_id: _shingles(text) for doc_id, text, *_ in rows}
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for left, right in combinations(
        [
            doc_id
            for doc_id in shingle_sets
            if shingle_sets[doc_id] and doc_id is not None
        ],
        2,
    ):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if components[left] != components[right] and 4 * overlap >= 3 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                doc_id: low if component == high else component
                for doc_id, component in components.items()
            }
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root_id, root_id == doc_id)
        for doc_id, root_id in components.items()
    )


def _apply_random_edits(rng, base_words, num_edits):
    edited_words = list(base_words)
    for position in rng.sample(range(len(edited_words)), num_edits):
        edited_words[position] = f"x{rng.randrange(10**6)}"
    return " ".join(edited_words)


def _adversarial_rows():
    """Build rows that stress near-duplicate detection.

    Includes a large cluster with outliers, documents sharing a passage, a transitive chain, and pairs at and just
    below the similarity threshold.
    """
    rng = random.Random(4)
    base_words = words(20, 120)
    shared_passage = words(21, 60)
    chain_words = words(22, 400)
    texts = [
        _apply_random_edits(rng, base_words, rng.choice([0, 1, 1, 2, 3, 4, 5]))
        for _ in range(220)
    ]
    texts += [
        " ".join(shared_passage + words(1000 + i, rng.randrange(3, 70)))
        for i in range(160)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for i in range(100):
        doc_words = words(2000 + i, 104)
        texts += [" ".join(doc_words), " ".join(doc_words[: 79 - i % 2]).upper()]
    rng.shuffle(texts)
    return edge_case_rows() + list(enumerate(texts, 100))


@pytest.mark.parametrize(
    "tiny", [False, True], ids=["as_in_production", "tiny_blocks_without_broadcasts"]
)
def test_adversarial_rows_match_brute_force(spark, tiny):
    session = spark.newSession()
    rows = _adversarial_rows()
    if tiny:
        session.conf.set(BROADCAST_ROWS_SETTING, "0")
        session.conf.set(HOT_KEY_ROWS_SETTING, "40")
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    result_df = find_near_duplicates(
        documents(session, rows),
        SimilarityConfig(leaf_size=6, block_size=8) if tiny else SimilarityConfig(),
    )
    assert Counter(row[:4] for row in collect_rows(result_df)) == _brute_force(rows)


def test_leaves_split_shared_passage_documents_but_keep_near_duplicates_together(spark):
    rng = random.Random(3)
    shared_passage = words(30, 80)
    base_words = words(31, 160)
    texts = [" ".join(shared_passage + words(5000 + i, 70)) for i in range(1500)]
    texts += [_apply_random_edits(rng, base_words, 1) for _ in range(500)]
    rows = [
        (doc_id, compute_minhash_signature(hash_shingles(text.encode(), 5)).tobytes())
        for doc_id, text in enumerate(texts)
    ]
    leaves_df = assign_leaves(
        create_df(spark, rows, "doc_id long, signature binary"),
        len(rows),
        0.75,
        0.95,
        64,
    )
    assert {
        doc_id
        for (doc_id,) in collect_rows(leaves_df.where("size > 200").select("doc_id"))
    } == set(range(1500, 2000))


def test_templated_documents_avoid_quadratic_shuffle(spark):
    member_schema = "anchor long, doc_id long, n_shingles long, documents long, shingles long, pivot long"
    template, shuffled_rows = words(40, 54), {}
    for num_docs in (600, 1200):
        texts = [
            " ".join(template + [f"own{doc_id}x{i}" for i in range(10)])
            for doc_id in range(num_docs)
        ]
        texts += [
            f"{texts[7]} more",
            " ".join(template[:-1] + ["other"] + texts[8].split()[54:] + template[-5:]),
        ]
        shingle_sets = [
            (doc_id, hash_shingles(text.encode(), 5))
            for doc_id, text in enumerate(texts)
        ]
        members = [
            (0, doc_id, len(shingles), len(shingle_sets), 60 * len(shingle_sets), 0)
            for doc_id, shingles in shingle_sets
        ]
        with measured_work(spark) as metrics:
            links_df = verify_candidate_links(
                create_df(spark, members, member_schema),
                len(members),
                create_df(
                    spark,
                    [(doc_id, shingles.tobytes()) for doc_id, shingles in shingle_sets],
                    "doc_id long, hashes binary",
                ),
                threshold=0.75,
                block_size=8,
            )
            assert {link for link in collect_rows(links_df) if link[0] != link[1]} == {
                (num_docs, 7),
                (num_docs + 1, 8),
            }
        shuffled_rows[num_docs] = sum(map(sum, metrics.shuffled_rows.values()))
    assert shuffled_rows[1200] < 2.2 * shuffled_rows[600]


def test_sample_corpus_matches_brute_force(spark, sample_data):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet")
    expected = _brute_force(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    assert (
        Counter(
            row[:4]
            for row in collect_rows(
                near_duplicates(spark, str(sample_data / "sf0.001"))
            )
        )
        == expected
    )


def test_keeps_one_row_per_cluster(spark):
    docs_df = documents(spark, [*edge_case_rows(), (None, generate_text(4, 25), "b")])
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in collect_rows(deduplicated_df)) == Counter(
        [1, 2, 3, 4, 6, 7, 8, 10, None, None, -11]
    )


def test_empty_input(spark):
    assert not collect_rows(drop_near_duplicates(documents(spark, [])))


def test_jaccard_comparison_is_exact_and_minhash_is_unbiased():
    doc_words = words(1, 8004)
    shingle_sets = [
        hash_shingles(" ".join(doc_words[:length]).encode(), 5)
        for length in (8004, 6004, 6003, 100)
    ]
    assert np.transpose(find_similar_sets(shingle_sets, Fraction(3, 4))).tolist() == [
        [0, 1],
        [1, 2],
    ]
    signature_pairs = [
        [
            compute_minhash_signature(
                hash_shingles(generate_text(seed, size).encode(), 5)
            )
            for size in (104, 79)
        ]
        for seed in range(300)
    ]
    jaccard_estimates = np.mean(
        [left == right for left, right in signature_pairs], axis=1
    )
    assert (
        jaccard_estimates.mean() == pytest.approx(0.75, abs=0.01)
        and jaccard_estimates.std() < 0.045
    )


def test_tree_count_grows_with_corpus_size_and_recall():
    assert (
        compute_tree_count(10**3, 0.75, 0.95, 64)
        < compute_tree_count(10**9, 0.75, 0.95, 64)
        < compute_tree_count(10**9, 0.75, 0.999, 64)
    )
    assert compute_tree_count(10**9, 1.0, 0.95, 64) == 1
