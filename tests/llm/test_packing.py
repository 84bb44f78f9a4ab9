"""Tests for tokenization and sequence packing: lossless round trips and the sum-of-squares placement rule."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from deskmeter.llm.corpus import tokenizer_file
from deskmeter.llm.mixing import mix_sources
from deskmeter.llm.packing import (
    SequencePacker,
    assemble_sequences,
    pack_documents,
    pack_in_order,
    pack_pieces,
)
from deskmeter.llm.reports import PACKING_TOKENIZER
from deskmeter.llm.tokenizing import Encoder, pack_token_ids
from deskmeter.llm.word_memo import WordCache
from deskmeter.workspace import materialize_as_table
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text

pytestmark = pytest.mark.overlap


def assert_contiguous(placements, capacity):
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name):
    rng = random.Random(2)
    tokenizer_json = tokenizer_file(name).read_text(encoding="utf-8")
    fragments = [
        *"aBJIsz.,.,'!1  \n\x0b\x1c\x85\xa0 éÉßΣİж̌́ͅ\x00\U0001f600",
        "'re",
        "'LL",
        "the",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "ᄒ", "ᅡ"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(6000)]
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch in (texts[:3000], texts[2000:]):
        expected = [
            pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)
            for text in batch
        ]
        assert encoder.encode(pa.array(batch)).to_pylist() == expected


def test_word_cache_stays_correct_after_eviction():
    cache_misses = []
    cache = WordCache(
        lambda word: cache_misses.append(word) or len(word), pa.int64(), max_bytes=200
    )
    for size in range(1, 30):
        word_lists = [["a", "b" * size], [], ["c" * size, "a"]]
        assert cache.values_of(pa.array(word_lists)).to_pylist() == [
            [1, size],
            [],
            [size, 1],
        ]
    assert cache_misses.count("a") == 1


def test_placement_minimizes_sum_of_squares():
    capacity = 30
    lengths = np.random.default_rng(1).integers(1, 31, 400)
    packer, gaps, (sequence_ids, offsets) = (
        SequencePacker(capacity),
        {},
        np.empty((2, len(lengths)), int),
    )
    for index in np.argsort(-lengths, kind="stable"):
        sequence_ids[index], offsets[index] = packer.place(lengths[index], new_id=index)
        costs = {}
        for sequence_id in (
            sequence_id for sequence_id, gap in gaps.items() if gap >= lengths[index]
        ):
            gap_counts = Counter(
                gap - lengths[index] * (other_id == sequence_id)
                for other_id, gap in gaps.items()
            )
            costs[sequence_id] = (
                sum(count**2 for gap, count in gap_counts.items() if gap),
                gaps[sequence_id],
            )
        assert costs.get(sequence_ids[index]) == min(costs.values(), default=None)
        gaps[sequence_ids[index]] = capacity - offsets[index] - lengths[index]
    assert_contiguous(zip(sequence_ids, offsets, lengths), capacity)
    with pytest.raises(ValueError, match="from 1 to 30"):
        packer.place(31, new_id=0)


def test_packing_round_trips_every_document(spark, sample_data):
    texts = pq.read_table(sample_data / "sf0.001/documents.parquet")["text"].to_pylist()
    rows = [
        *edge_case_rows(),
        (50, "a " * 511),
        (51, "a " * 512),
        *enumerate(texts, 100),
    ]
    capacity = 512
    tokenizer = Tokenizer.from_file(str(tokenizer_file(PACKING_TOKENIZER)))
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        piece_starts = enumerate(range(0, len(token_ids), capacity))
        expected.update(
            (doc_id, piece, pack_token_ids(token_ids[start : start + capacity]))
            for piece, start in piece_starts
        )

    packed_df = pack_documents(
        documents(spark, rows), tokenizer_file(PACKING_TOKENIZER), capacity, 1
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = Counter()
    for sequence in sequences:
        assert len(sequence.ids) == 4 * sequence.length <= 4 * capacity
        ends = [part.offset for part in sequence.parts[1:]] + [sequence.length]
        actual.update(
            (p.doc_id, p.piece, sequence.ids[4 * p.offset : 4 * end])
            for p, end in zip(sequence.parts, ends)
        )
    assert actual == expected
    assert (
        len(sequences)
        <= 1.01 * sum(sequence.length for sequence in sequences) / capacity
    )


def test_duplicate_rows_do_not_skew_shards(spark):
    rows = [(7, 0, 30)] * 600 + [(doc_id, 0, 1 + doc_id % 97) for doc_id in range(1200)]
    packed_rows = pack_pieces(
        create_df(spark, rows, "doc_id long, piece int, length long"), 100, shards=4
    ).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert max(Counter(row.sequence_id >> 33 for row in packed_rows).values()) < 500
    num_sequences = assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in packed_rows], 100
    )
    assert num_sequences <= 1.05 * math.ceil(sum(row[2] for row in rows) / 100)


def test_pack_in_order_follows_materialized_mix_and_separates_duplicates(spark):
    session = spark.newSession()
    weights = {"a": 5, "b": 2, "c": 1}
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 23), "abc"[doc_id % 3])
        for doc_id in range(1500)
    ]
    mixed_df = materialize_as_table(
        mix_sources(
            documents(session, rows), weights, 1, 2, block_tokens=16
        ).documents()
    )
    files = sorted(file.removeprefix("file://") for file in mixed_df.inputFiles())
    stored_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    pieces = pack_in_order(
        mixed_df, tokenizer_file(PACKING_TOKENIZER), 256, 1, shard_size=300
    ).collect()
    assert len(files) > 1 and sorted(
        (piece.place, piece.doc_id) for piece in pieces
    ) == list(enumerate(stored_ids))
    assert (
        len({(piece.sequence_id, piece.doc_id) for piece in pieces})
        == len(pieces)
        > len(set(stored_ids))
    )
    num_sequences = assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 256
    )
    assert num_sequences <= 1.03 * sum(piece.length for piece in pieces) / 256

    pieces.sort(key=lambda piece: piece.sequence_id)
    for shard, start in enumerate(range(0, len(pieces) - 300, 300)):
        shard_pieces, token_counts = pieces[start : start + 300], Counter()
        for piece in shard_pieces:
            token_counts[rows[piece.doc_id][2]] += piece.length
        assert {piece.place // 300 for piece in shard_pieces} == {shard}
        assert all(
            abs(token_counts[source] / token_counts.total() - weight / 8) < 0.03
            for source, weight in weights.items()
        )


def test_pack_in_order_handles_edge_case_rows(spark):
    pieces = pack_in_order(
        documents(spark, edge_case_rows()), tokenizer_file(PACKING_TOKENIZER), 4096, 1
    ).collect()
    assert Counter(piece.doc_id for piece in pieces if not piece.piece) == Counter(
        row[0] for row in edge_case_rows()
    )
    assert len({piece.sequence_id for piece in pieces if piece.doc_id == 10}) == 2
    assert_contiguous(
        [(piece.sequence_id, piece.offset, piece.length) for piece in pieces], 4096
    )


@pytest.mark.parametrize("pack", [pack_documents, pack_in_order])
def test_empty_input(spark, pack):
    assert not collect_rows(
        pack(documents(spark, []), tokenizer_file(PACKING_TOKENIZER), 8, 1)
    )
