"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from deskmeter.llm.batches import (
    Batches,
    map_batches,
    iter_python_values,
    iter_text_slices,
)
from deskmeter.llm.corpus import valid_utf8_text
from deskmeter.llm.word_memo import WordCache

ID_BYTES = 4

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# Normalizer and pre-tokenizer configs of BPE tokenizers that lowercase text and encode each word independently.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN = re.compile(r"<\|\w+\|>")

# Case is significant in special tokens and before combining accents, whose UTF-8 lead byte is CC or CD.
_CASE_SENSITIVE_MARKERS = (b"<|", b"\xcc", b"\xcd")
_PUNCTUATION_SPLIT_RULES = (
    (re.compile(rb"\.(?<=[a-z]\.)"), b" ."),
    (re.compile(rb",(?<=[a-z],)"), b" ,"),
)

# Code points of the Latin, Greek and Cyrillic alphabets, whose letters never compose with one another.
_ALPHABET_CODE_POINTS = range(0x530)


class Encoder:
    """Encodes texts with a `tokenizers` tokenizer as little-endian 32-bit ids, without adding special tokens.

    If the tokenizer encodes words independently, ids are cached per word. Such a tokenizer ignores case and splits
    periods and commas from letters, so doing both up front lets all variants of a word share a cache entry. Other
    tokenizers encode each text in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = None
        if _encodes_words_independently(json.loads(definition)):
            self._word_ids = WordCache(self._word_encoder(), pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if self._word_ids is None:
            return pa.array(
                map(self._encode_text, iter_python_values(texts)), pa.binary()
            )
        normalized = pa.array(
            map(_normalize_text, iter_python_values(texts.cast(pa.binary()))),
            pa.string(),
        )
        return pc.binary_join(
            self._word_ids.values_of(pc.ascii_split_whitespace(normalized)), b""
        )

    def _encode_text(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )

    def _word_encoder(self) -> Callable[[str], bytes]:
        """Build an `_encode_text` equivalent that calls the BPE model directly for words needing no preprocessing."""
        normalize = self._tokenizer.normalizer.normalize_str
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        letters = [
            letter
            for letter in map(chr, _ALPHABET_CODE_POINTS)
            if letter.isalpha() and normalize(letter) == letter
        ]
        byte_level_map = {
            ord(letter): split(letter)[0][0]
            for letter in letters
            if len(split(f"a{letter}")) == 1
        }
        is_normalized_word = re.compile(
            f"[{''.join(map(chr, byte_level_map))}]+"
        ).fullmatch
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> bytes:
            if is_normalized_word(word):
                return pack_token_ids(
                    [token.id for token in tokenize(word.translate(byte_level_map))]
                )
            return self._encode_text(word)

        return encode_word


def _normalize_text(text: bytes) -> bytes:
    if not any(marker in text for marker in _CASE_SENSITIVE_MARKERS):
        text = text.lower()
    for pattern, replacement in _PUNCTUATION_SPLIT_RULES:
        text = pattern.sub(replacement, text)
    return text


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_into_chunks(
    docs: DataFrame,
    tokenizer_file: Path | str,
    max_length: int,
    eos_id: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per chunk: doc_id, zero-based `piece` index, `start` token offset, `length` and binary `ids`.

    Each document is tokenized in full and terminated with `eos_id`, so a null or empty text has one token. Documents
    longer than `max_length` are split into chunks of that length, of which only the last may be shorter. Rows are
    processed independently: null ids and duplicates pass through, and empty input gives empty output. The `carried`
    columns are copied to each chunk and other columns are dropped. `tokenizer_file` only needs to be readable on the
    driver.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    eos_bytes = pack_token_ids([eos_id])

    def iter_chunks(documents: pa.RecordBatch) -> Iterator[tuple]:
        encoded = _load_encoder(definition.value).encode(documents["text"])
        for row_index, ids in enumerate(iter_python_values(encoded)):
            ids += eos_bytes
            for chunk_index, start in enumerate(
                range(0, len(ids) // ID_BYTES, max_length)
            ):
                chunk = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                yield row_index, chunk_index, start, len(chunk) // ID_BYTES, chunk

    def tokenize_batches(batches: Batches) -> Batches:
        for batch in batches:
            for text_slice in iter_text_slices(batch["text"]):
                row_indices, *chunk_columns = map(
                    list, zip(*iter_chunks(batch[text_slice]))
                )
                doc_ids, *passthrough_columns = (
                    batch[text_slice].drop_columns("text").take(row_indices).columns
                )
                columns = [
                    doc_ids,
                    *map(pa.array, chunk_columns, _PIECES_SCHEMA.types[1:]),
                    *passthrough_columns,
                ]
                yield pa.record_batch(columns, [*_PIECES_SCHEMA.names, *carried])

    texts = docs.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text"), *carried
    )
    return map_batches(
        texts,
        tokenize_batches,
        StructType([*from_arrow_schema(_PIECES_SCHEMA), *texts.schema[2:]]).toDDL(),
    )


def _encodes_words_independently(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            _SPECIAL_TOKEN.fullmatch(token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    return Encoder(definition)
