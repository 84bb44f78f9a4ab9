"""Test token alignment against a reference built on the tokenizer libraries. The short texts are synthetic."""

import hashlib
import json
import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskmeter.llm import reports
from deskmeter.llm.alignment import align_tokenizers
from deskmeter.llm.corpus import tokenizer_file
from deskmeter.llm.tokenizer_pair import Vocabulary
from tests.comparison import collect_rows
from tests.llm.made_up import documents, edge_case_rows

pytestmark = pytest.mark.overlap

FRAGMENTS = [
    *" \n\t\r\x00\x1c\x85\xa0 ᠎    　﻿.,'-1éßİж中…’à́\U0001f600",
    *[" "] * 12,
    *[
        "  ",
        "\n\n",
        "'s",
        "'ll",
        "...",
        "the",
        "The",
        "ing",
        "unbelievable",
        "2024",
        "ﬁ",
    ],
    *["<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"],
]


def _files():
    return [tokenizer_file(name) for name in reports.ALIGNED_TOKENIZERS]


@cache
def _load_tokenizers(a_file, b_file):
    a_tokenizer = Tokenizer.from_file(str(a_file))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(model_file=str(b_file))


def _reference_groups(text, tokenizer_files):
    """Group both tokenizers' IDs at shared byte offsets. Each character of a byte-level token represents one byte."""
    if not text:
        return []
    a_tokenizer, b_tokenizer = _load_tokenizers(*tokenizer_files)
    a_encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    b_pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if (
        b"".join(b_pieces) != f" {text}".encode()
        or a_tokenizer.decode(a_encoding.ids) != f" {text}"
    ):
        return []
    end_offsets = [
        list(accumulate(map(len, tokens))) for tokens in (a_encoding.tokens, b_pieces)
    ]
    shared_offsets = set(end_offsets[0]) & set(end_offsets[1])
    groups = [([], []) for _ in shared_offsets]
    for side, ids in enumerate((a_encoding.ids, b_ids)):
        group_index = 0
        for token_id, end in zip(ids, end_offsets[side]):
            groups[group_index][side].append(token_id)
            group_index += end in shared_offsets
    return groups


def _reference_rows(docs, tokenizer_files):
    """Return (doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) per (doc_id, text), and pair counts."""
    aligned = []
    pair_counts = Counter()
    max_counts = defaultdict(int)
    for doc_id, text in docs:
        groups, links = _reference_groups(text, tokenizer_files), Counter()
        for a_ids, b_ids in groups:
            for a_id in set(a_ids):
                for b_id in set(b_ids):
                    links[a_id, b_id] += a_ids.count(a_id) * b_ids.count(b_id)
        pair_counts.update(links.keys())
        aligned.append((doc_id, groups, links))
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    rows = [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            links.total(),
            sum(
                link_count
                for pair, link_count in links.items()
                if pair_counts[pair] == max_counts[pair[0]]
            ),
            sum(link_count * pair_counts[pair] for pair, link_count in links.items()),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )
        for doc_id, groups, links in aligned
    ]
    return rows, {
        (*pair, count, count == max_counts[pair[0]])
        for pair, count in pair_counts.items()
    }


def _edge_case_documents():
    rng = random.Random(3)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 30))) for _ in range(3000)]
    return list(enumerate([*texts, "a ▁ b", "▁", "a", " "], 100))


def _assert_matches_reference(spark, rows, tokenizer_files, broadcast_limits):
    alignment = align_tokenizers(documents(spark, rows), *tokenizer_files)
    expected, expected_pairs = _reference_rows(
        [row[:2] for row in rows], tokenizer_files
    )
    assert set(collect_rows(alignment.pair_counts)) == expected_pairs
    for limit in broadcast_limits:
        actual_df = alignment.groups().join(
            alignment.support(limit).drop("doc_id"), "row"
        )
        actual_df = actual_df.select(
            "doc_id",
            "n_a",
            "n_b",
            "n_groups",
            "n_links",
            "n_best",
            "count_sum",
            "groups",
        )
        assert Counter(collect_rows(actual_df)) == Counter(expected)
    return expected


def test_edge_cases_match_reference_at_any_broadcast_limit(spark):
    assert all(Vocabulary.load(file.read_bytes()).is_wordwise for file in _files())
    _assert_matches_reference(
        spark, edge_case_rows() + _edge_case_documents(), _files(), [0, 200, 1_000_000]
    )


def test_large_group_from_repeated_text_is_not_exploded(spark):
    repeated_texts = [pattern * 30_000 for pattern in ("bn", "a", "-", " ")]
    expected = _assert_matches_reference(
        spark, list(enumerate(repeated_texts)), _files(), [10]
    )
    assert max(row[4] for row in expected) > 1_000_000


def test_tokenizer_without_word_splitting_encodes_full_texts(spark, tmp_path):
    a_file, b_file = _files()
    config = json.loads(a_file.read_text(encoding="utf-8"))
    config["pre_tokenizer"]["use_regex"] = False
    config["normalizer"] = {"type": "NFKC"}
    modified_file = tmp_path / "changed.json"
    modified_file.write_text(json.dumps(config))
    assert not Vocabulary.load(modified_file.read_bytes()).is_wordwise
    _assert_matches_reference(
        spark, _edge_case_documents()[:500], [modified_file, b_file], [100]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no_rows", "no_tokens"]
)
def test_empty_input(spark, rows):
    _assert_matches_reference(spark, rows, _files(), [10])


def test_report_matches_reference_on_sample_corpus(spark, sample_data):
    corpus_dir = sample_data / "sf0.001"
    docs = pq.read_table(corpus_dir / "documents.parquet")
    rows, _ = _reference_rows(
        zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()), _files()
    )
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in rows
    ]
    actual_df = reports.token_alignment(spark, str(corpus_dir))
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert (
        actual_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert sorted(collect_rows(actual_df)) == sorted(expected)
