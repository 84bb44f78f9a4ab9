"""Tests for source mixing: token targets, block sizes and schedule balance."""

import math
from collections import Counter, defaultdict

import pytest

from deskmeter.llm.mixing import find_golden_stride, mix_sources
from deskmeter.operators.joins import BROADCAST_ROWS_SETTING
from tests.comparison import collect_rows
from tests.llm.made_up import documents, edge_case_rows, generate_text

pytestmark = pytest.mark.overlap

CORPUS = [
    (
        doc_id,
        generate_text(doc_id, 1 + doc_id % 40),
        "hot" if doc_id % 3 else f"s{doc_id % 7}",
    )
    for doc_id in range(400)
]


def _reference_targets(sizes):
    """Allocate the token budget by weight, redistributing the excess from capped sources until none remains."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, excess = dict.fromkeys(sizes, 0.0), 1.5 * sum(sizes.values())
    while excess:
        tokens_per_weight = excess / sum(weights.values())
        targets |= {
            source: targets[source] + tokens_per_weight * weight
            for source, weight in weights.items()
        }
        excess = sum(
            max(0, target - 2 * sizes[source]) for source, target in targets.items()
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
        targets = {
            source: min(target, 2 * sizes[source]) for source, target in targets.items()
        }
    return targets


def test_sources_meet_targets_regardless_of_row_order_and_partitioning(
    spark, spark_at_scale
):
    rows = [
        *CORPUS,
        *(row for row in edge_case_rows() if row[0] != 6),
        (900, generate_text(1, 9000), "a"),
        (901, None, "bare"),
    ]
    no_broadcast_session = spark_at_scale.newSession()
    no_broadcast_session.conf.set(BROADCAST_ROWS_SETTING, "0")
    no_broadcast_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    result, reordered_result = (
        mix_sources(documents(session, input_rows), (3, 1, 2), 1.5, 2, block_tokens=64)
        .taken()
        .collect()
        for session, input_rows in ((spark, rows), (no_broadcast_session, rows[::-1]))
    )
    assert Counter(result) == Counter(reordered_result)
    expected_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter((row.doc_id, row.size, row.source) for row in result) == Counter(
        expected_sizes
    )

    source_sizes = Counter()
    sampled_tokens = Counter()
    for row in result:
        source_sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    targets = _reference_targets(source_sizes)
    for row in result:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.taken <= 2 * row.size
            and abs(sampled_tokens[row.source] - row.target) <= 0.5
        )


def test_blocks_are_full_and_every_schedule_prefix_is_balanced(spark):
    mix = mix_sources(
        documents(spark, CORPUS),
        {"hot": 5, "s0": 2, "s1": 1},
        0.5,
        max_epochs=4,
        block_tokens=8,
    )
    pieces_by_slot = defaultdict(list)
    for piece in mix.pieces.orderBy("slot", "offset").collect():
        assert piece.offset == sum(
            previous.length for previous in pieces_by_slot[piece.slot]
        )
        pieces_by_slot[piece.slot].append(piece)
    assert list(pieces_by_slot) == list(range(len(pieces_by_slot)))
    assert (
        sum(
            sum(piece.length for piece in pieces) != 8
            for pieces in pieces_by_slot.values()
        )
        <= 3
    )

    slot_counts, epochs = Counter(), Counter()
    for slot, pieces in pieces_by_slot.items():
        (source,) = {piece.source for piece in pieces}
        assert pieces[0].epoch >= epochs[source]
        slot_counts[source], epochs[source] = slot_counts[source] + 1, pieces[-1].epoch
        assert all(
            abs(slot_counts[name] - (slot + 1) * weight / 8) < 4
            for name, weight in (("hot", 5), ("s0", 2), ("s1", 1))
        )


def test_slots_match_reference_golden_ratio_schedule_and_appear_in_output(spark):
    mix = mix_sources(documents(spark, CORPUS), (3, 1, 2), 1.5, 2, block_tokens=16)
    rows = mix.taken().collect()
    pieces = mix.pieces.collect()
    quotas = sorted({(row.source, round(row.target)) for row in rows})
    block_sources = [
        source for source, quota in quotas for _ in range(math.ceil(quota / 16))
    ]
    stride = find_golden_stride(len(block_sources))
    assert abs(stride / len(block_sources) - (math.sqrt(5) - 1) / 2) < 0.15
    expected_schedule = {
        (slot, block_sources[slot * stride % len(block_sources)])
        for slot in range(len(block_sources))
    }
    assert {(piece.slot, piece.source) for piece in pieces} == expected_schedule
    for row in rows:
        slots = [piece.slot for piece in pieces if piece.doc_id == row.doc_id] or [None]
        assert (row.first_slot, row.last_slot) == (min(slots), max(slots))


def test_documents_are_repeated_once_per_epoch(spark):
    rows = [*edge_case_rows(), *[(12, "again and again", "b")] * 5]
    docs_df = documents(spark, rows)
    mixed_df = mix_sources(docs_df, [1], volume=3, max_epochs=2).documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[:3] for row in collect_rows(mixed_df)) == Counter(
        row for row in rows * 2 if (row[1] or "").strip()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["none", "wordless"])
def test_empty_or_blank_input_samples_no_tokens(spark, rows):
    mix = mix_sources(documents(spark, rows), (3, 1, 2), 1.5, 2)
    assert sorted(collect_rows(mix.taken())) == [
        (row[0], 0, 0, 0.0, 0, "a", None, None) for row in rows
    ]


def test_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(find_golden_stride(num_slots), num_slots) == 1
        for num_slots in [*range(1, 500), 10**12]
    )
