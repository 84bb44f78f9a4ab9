"""Unigram token counting with a Viterbi search that does not materialize tokens.

An Aho-Corasick automaton finds the vocabulary pieces that end at each position. The search tracks only the best score
and its token count, so it needs no lattice or backtracking. Each executor process caches per-word counts, and no
shuffle is required.
"""

import re
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from deskmeter.llm.batches import map_text_slices, iter_python_values
from deskmeter.llm.corpus import valid_utf8_text
from deskmeter.llm.word_memo import WordCache

# Unigram tokenizers score an out-of-vocabulary character this far below their lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# Normalized text encodes spaces as U+2581. A word is a run of these markers plus the text up to the next marker.
_WORD = re.compile("▁+[^▁]*|[^▁]+")


class UnigramCounter:
    """Counts the tokens in the best-scoring segmentation of normalized text.

    Follows unigram tokenizer rules: ties go to the path with the longest final piece. With `byte_fallback`, an
    out-of-vocabulary character counts as one token per UTF-8 byte; otherwise, each run of them is one unknown token.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._words_are_independent = "▁" in scores and all(
            map(_WORD.fullmatch, scores)
        )
        self._word_counts = WordCache(self._search, pa.int64())

    def count(self, texts: pa.Array) -> pa.Array:
        """Count the tokens in each text, using cached per-word counts unless a token can span a word boundary."""
        if not self._words_are_independent:
            return pa.array(map(self._search, iter_python_values(texts)), pa.int64())
        delimited = pc.replace_substring(
            pc.replace_substring(texts, "▁", " ▁"), "▁ ", "▁"
        )
        counts = self._word_counts.values_of(pc.split_pattern(delimited, " "))
        return pa.array(
            np.diff(
                np.cumulative_sum(counts.values.to_numpy(), include_initial=True)[
                    counts.offsets
                ]
            )
        )

    def _search(self, text: str) -> int:
        path_scores, counts = [0.0], [0]
        matches = self._pieces.iter(text)
        match = next(matches, None)
        prev_is_unknown = False
        for position, character in enumerate(text):
            best_score, count, length = float("-inf"), 0, 0
            # Pieces ending at this position are yielded longest first, so the strict comparison keeps the longest on ties.
            while match is not None and match[0] == position:
                length, score = match[1]
                if path_scores[-length] + score > best_score:
                    best_score = path_scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                length != 1 and path_scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                best_score = path_scores[-1] + self._unknown_score
                count = counts[-1] + (
                    len(character.encode())
                    if self._byte_fallback
                    else not prev_is_unknown
                )
            prev_is_unknown = is_unknown
            path_scores.append(best_score)
            counts.append(count)
        return counts[-1]


def count_tokens(docs: DataFrame, model_file: Path | str) -> DataFrame:
    """Return doc_id and `n_tokens` for each row, excluding BOS and EOS tokens.

    `model_file` is a SentencePiece model that supplies the normalization, pieces and scores; it only needs to be
    readable on the driver. Scores are summed in double precision. Null or empty texts have 0 tokens, and long texts are
    not truncated. Rows are processed independently: null ids and duplicates pass through, and empty input gives empty
    output.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(Path(model_file).read_bytes())

    def count_batch(texts: pa.Array) -> pa.Array:
        processor, counter = _load_model(model.value)
        return counter.count(
            pa.array(map(processor.normalize, iter_python_values(texts)), pa.string())
        )

    return docs.select(
        "doc_id",
        map_text_slices(spark, valid_utf8_text(), count_batch, "long").alias(
            "n_tokens"
        ),
    )


@lru_cache(maxsize=1)
def _load_model(
    model: bytes,
) -> tuple[sentencepiece.SentencePieceProcessor, UnigramCounter]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(processor.get_piece_size())
    reserved_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        processor.id_to_piece(i): processor.get_score(i)
        for i in ids
        if not any(check(i) for check in reserved_checks)
    }
    return processor, UnigramCounter(
        scores, byte_fallback=any(map(processor.is_byte, ids))
    )
