"""Feature hashing of character n-grams for batches of texts."""

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmeter.llm.batches import unpack_binary_array

_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Generate n-grams in chunks of this many characters, regardless of text length.
_CHUNK_CHARACTERS = 1 << 15


@dataclass(frozen=True)
class NGramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2 ** `bits` buckets.

    Letters and combining marks are lowercased. Runs of other characters collapse to a single space, and the text is
    padded with a space at both ends.
    """

    longest: int = 4
    bits: int = 18

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits

    def cells(self, texts: pa.Array, row_indices: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the flat index `row_indices[i] * buckets + bucket` of each n-gram of text i, in bounded-size arrays."""
        code_points, text_indices = _normalize_code_points(texts)
        for start in range(0, len(code_points), _CHUNK_CHARACTERS):
            chunk = slice(start, start + _CHUNK_CHARACTERS + self.longest - 1)
            yield np.concatenate(
                list(
                    self._cells_by_length(
                        code_points[chunk], text_indices[chunk], row_indices
                    )
                )
            )

    def _cells_by_length(
        self, code_points: np.ndarray, text_indices: np.ndarray, row_indices: np.ndarray
    ) -> Iterator[np.ndarray]:
        row_offsets = row_indices[text_indices] * self.buckets
        hashes = np.zeros(len(code_points), np.uint32)
        for offset in range(min(self.longest, len(code_points))):
            count = min(_CHUNK_CHARACTERS, len(code_points) - offset)
            hashes = hashes[:count]
            hashes = (
                hashes ^ hashes >> 15 ^ code_points[offset : offset + count]
            ) * _HASH_MULTIPLIER
            yield (row_offsets[:count] + (hashes >> 32 - self.bits))[
                text_indices[:count] == text_indices[offset : offset + count]
            ]


def has_letter(texts: pa.Array) -> np.ndarray:
    """Return whether each text contains a Unicode letter."""
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated normalized code points of all texts, and the text index of each code point."""
    padded = pc.binary_join_element_wise(" ", texts, " ", "")
    utf8_bytes, _ = unpack_binary_array(padded)
    code_points = _build_case_fold_table()[
        np.frombuffer(str(utf8_bytes, "utf-8").encode("utf-32-le"), "<u4")
    ]
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), pc.utf8_length(padded).to_numpy()
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1] | (text_indices[1:] != text_indices[:-1])
    keep_mask[:1] = True
    return code_points[keep_mask], text_indices[keep_mask]


@cache
def _build_case_fold_table() -> np.ndarray:
    def fold_case(character: str) -> int:
        return (
            ord(character.lower()[0])
            if unicodedata.category(character)[0] in "LM"
            else _SPACE
        )

    return np.fromiter(map(fold_case, map(chr, range(sys.maxunicode + 1))), np.uint32)
