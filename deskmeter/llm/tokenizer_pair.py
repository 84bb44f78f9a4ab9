"""Encode the same texts with two tokenizers and map their token ids to bytes."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from deskmeter.llm.batches import pack_binary_array, unpack_binary_array
from deskmeter.llm.word_memo import WordCache

# Bytes that a byte-level vocabulary maps to themselves. The rest map, in order, to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Splitting a text at `_find_word_starts` is only safe if no token contains this pattern.
_CROSSES_WORD_BOUNDARY = re.compile(rb"[^\x00-\x20][ \n]|[A-Za-z][.,]")

# Serialized protobuf `normalizer_spec { add_dummy_prefix: false }`. Appending it to a model overrides only that field.
_NO_LEADING_SPACE = bytes.fromhex("1a 02 18 00")

# A probe string that any trimming, case folding or Unicode normalization would change.
_NORMALIZER_PROBE = "  A  ﬁ\téé \n "


@dataclass(frozen=True)
class Vocabulary:
    """An encoder that adds no special tokens or prefix, together with the bytes of each token id.

    `is_wordwise` is true if words can be encoded independently.
    """

    encode: Callable[[str], list[int]]
    spellings: pa.Array
    is_wordwise: bool

    @classmethod
    def load(cls, content: bytes) -> Vocabulary:
        """Load from the contents of a byte-level BPE tokenizer JSON file or a SentencePiece model."""
        return (
            cls._byte_level(content.decode())
            if content.startswith(b"{")
            else cls._sentence_piece(content)
        )

    @classmethod
    def _byte_level(cls, definition: str) -> Vocabulary:
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer of a JSON file must be byte-level")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)
        )
        entries = tokenizer.get_vocab(with_added_tokens=False).items()
        token_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1", "replace")
            for token, token_id in entries
        }
        token_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        wordwise_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        return cls(
            lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
            pa.array(
                [
                    token_bytes.get(token_id, b"")
                    for token_id in range(max(token_bytes) + 1)
                ]
            ),
            config["normalizer"] is None
            and all(
                (config["pre_tokenizer"] or {}).get(name) == value
                for name, value in wordwise_config.items()
            )
            and all(token["special"] for token in config["added_tokens"]),
        )

    @classmethod
    def _sentence_piece(cls, model: bytes) -> Vocabulary:
        processor = SentencePieceProcessor(model_proto=model + _NO_LEADING_SPACE)

        def id_to_bytes(token_id: int) -> bytes:
            piece = processor.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if processor.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        token_bytes = [
            id_to_bytes(token_id) for token_id in range(processor.vocab_size())
        ]
        preserves_text = (
            processor.normalize(_NORMALIZER_PROBE).replace("▁", " ")
            == _NORMALIZER_PROBE
        )
        is_wordwise = preserves_text and not any(
            map(_CROSSES_WORD_BOUNDARY.search, token_bytes)
        )
        return cls(processor.encode, pa.array(token_bytes), is_wordwise)


class TokenizerPair:
    """Encodes texts with two vocabularies, returning token ids as binary arrays of `id_type`.

    If neither vocabulary has tokens that cross word boundaries, ids are cached per word without changing the result.
    """

    def __init__(self, first: Vocabulary, second: Vocabulary):
        self.vocabularies = first, second
        # The maximum value of this dtype is never a valid token id.
        self.id_type = np.min_scalar_type(
            max(len(first.spellings), len(second.spellings))
        )
        value_type = pa.struct({"a": pa.binary(), "b": pa.binary()})
        self._word_ids = WordCache(self._encode_word, value_type, word_type=pa.binary())

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Return each UTF-8 text's ids per vocabulary. Both are empty unless both encodings round-trip exactly."""
        content, offsets = unpack_binary_array(texts)
        is_start = np.zeros(len(content) + 1, bool)
        if all(vocabulary.is_wordwise for vocabulary in self.vocabularies):
            is_start[3:-1] = _find_word_starts(content)
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        word_offsets = np.searchsorted(starts, offsets)
        encoded_words = self._word_ids.values_of(
            pa.ListArray.from_arrays(word_offsets, pack_binary_array(content, starts))
        )

        encoded, is_lossless = [], True
        for vocabulary, word_ids in zip(
            self.vocabularies, encoded_words.values.flatten()
        ):
            ids, bounds = unpack_binary_array(word_ids, self.id_type)
            decoded, byte_offsets = unpack_binary_array(vocabulary.spellings.take(ids))
            is_lossless = pc.and_(
                is_lossless,
                pc.equal(
                    pack_binary_array(decoded, byte_offsets[bounds[word_offsets]]),
                    texts,
                ),
            )
            encoded.append(pack_binary_array(ids, bounds[word_offsets]))
        return [pc.if_else(is_lossless, ids, b"") for ids in encoded]

    def _encode_word(self, word: bytes) -> tuple[bytes, ...]:
        text, typecode = word.decode(), self.id_type.char
        return tuple(
            array(typecode, vocabulary.encode(text)).tobytes()
            for vocabulary in self.vocabularies
        )


def _find_word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask of word starts for `content[3:]`.

    A word starts at a space or newline after a visible character, or at a period or comma after an ASCII letter.
    Non-ASCII whitespace and the SentencePiece space marker have the UTF-8 lead byte C2, E1, E2 or E3.
    """
    byte, prev_byte = content[3:], content[2:-1]
    after_visible = (
        (prev_byte > 0x20) & (content[1:-2] != 0xC2) & (content[:-3] - 0xE1 > 2)
    )
    after_letter = (prev_byte | 0x20) - ord("a") < 26
    is_whitespace = (byte == ord(" ")) | (byte == ord("\n"))
    is_punctuation = (byte == ord(".")) | (byte == ord(","))
    return is_whitespace & after_visible | is_punctuation & after_letter
