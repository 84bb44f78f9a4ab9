"""Tests for token counting, checked against the Hugging Face Tokenizers and SentencePiece unigram models."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers.models import Unigram

from deskmeter.llm.corpus import tokenizer_file
from deskmeter.llm.reports import COUNTING_VOCABULARY
from deskmeter.llm.token_counts import UnigramCounter, count_tokens
from tests.comparison import collect_rows
from tests.llm.made_up import documents, edge_case_rows

pytestmark = pytest.mark.overlap

# Appending this protobuf field to a serialized SentencePiece model sets the model type to unigram.
_UNIGRAM_MODEL_OVERRIDE = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.mark.parametrize("byte_fallback", [True, False])
def test_ties_and_unknown_characters_on_random_vocabularies(byte_fallback):
    rng = random.Random(5)
    for trial in range(200):
        pieces = {"".join(rng.choices("abé▁", k=rng.randint(1, 4))) for _ in range(25)}
        if trial % 2:
            pieces = {"▁", *(piece for piece in pieces if "▁" not in piece.lstrip("▁"))}
        scores = {
            piece: -float(rng.choice([len(piece), len(piece), 2]))
            for piece in sorted(pieces)
        }
        reserved_tokens = [
            ("<unk>", 0.0),
            *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
        ]
        model = Unigram([*reserved_tokens, *scores.items()], 0, byte_fallback)
        texts = [
            "".join(rng.choices("aabbé▁?\U0001f600", k=rng.randrange(30)))
            for _ in range(30)
        ]
        counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts))
        assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_counts_match_reference_on_sample_corpus_and_edge_cases(spark, sample_data):
    model_file = tokenizer_file(COUNTING_VOCABULARY)
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    model = Unigram(
        [
            (processor.id_to_piece(i), processor.get_score(i))
            for i in range(len(processor))
        ],
        0,
        True,
    )
    texts = pq.read_table(sample_data / "sf0.001/documents.parquet")["text"].to_pylist()
    rows = edge_case_rows() + list(enumerate(texts, 100))
    expected = Counter(
        (row[0], len(model.tokenize(processor.normalize(row[1] or "")))) for row in rows
    )
    assert (
        Counter(collect_rows(count_tokens(documents(spark, rows), model_file)))
        == expected
    )


def test_counts_match_sentencepiece(spark, tmp_path):
    model_file = tmp_path / "unigram.model"
    model_file.write_bytes(
        tokenizer_file(COUNTING_VOCABULARY).read_bytes() + _UNIGRAM_MODEL_OVERRIDE
    )
    processor = sentencepiece.SentencePieceProcessor(model_file=str(model_file))
    texts = [
        "The quick brown fox jumps.",
        "Internationalisierung überall",
        "Une journée\U0001f600 ensoleillée",
    ]
    counts = sorted(
        collect_rows(count_tokens(documents(spark, list(enumerate(texts))), model_file))
    )
    assert counts == [
        (doc_id, len(processor.encode(text))) for doc_id, text in enumerate(texts)
    ]


def test_empty_input(spark):
    assert not collect_rows(
        count_tokens(documents(spark, []), tokenizer_file(COUNTING_VOCABULARY))
    )
