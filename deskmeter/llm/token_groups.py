"""Batch alignment of two tokenizations into groups of tokens that cover the same bytes.

Each tokenization is stored as `ids` and `ends`, a one-byte flag per token that is 1 for the last token of each group.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmeter.llm.batches import (
    pack_binary_array,
    unpack_binary_array,
    find_run_bounds,
    iter_text_slices,
)
from deskmeter.llm.tokenizer_pair import TokenizerPair
from deskmeter.llm.word_memo import WordCache

SIDES = ("a", "b")
STORED_COLUMNS = ["a_ids", "b_ids", "a_ends", "b_ends"]

# Alignment uses about 30 times the input size in memory, so texts are processed in slices of this many bytes.
_SLICE_BYTES = 2 << 20


class Aligner:
    """Aligns two tokenizations window by window, caching each window's alignment by its token ids.

    A window starts at an anchor: a byte offset where both tokenizations start a token with a leading space.
    """

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        token_bytes = [vocabulary.spellings for vocabulary in pair.vocabularies]
        self._lengths = [pc.binary_length(side).to_numpy() for side in token_bytes]
        self._length_lists = [lengths.tolist() for lengths in self._lengths]
        self._is_marked = [
            pc.starts_with(side, " ").to_numpy(zero_copy_only=False)
            for side in token_bytes
        ]
        self._separator = int(np.iinfo(pair.id_type).max)
        value_type = pa.struct(dict.fromkeys(SIDES, pa.binary()))
        self._window_ends = WordCache(
            self._align_window, value_type, word_type=pa.binary()
        )

    def align(self, texts: pa.Array) -> pa.StructArray:
        """Return the `STORED_COLUMNS` for each text with a space prepended. All four are empty for an empty text."""
        return pa.concat_arrays(
            [
                self._align_part(texts[text_slice])
                for text_slice in iter_text_slices(texts, _SLICE_BYTES)
            ]
        )

    def _align_part(self, texts: pa.Array) -> pa.StructArray:
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")
        )
        encoded = self._pair.encode(prefixed.cast(pa.binary()))
        ids, bounds = zip(
            *(unpack_binary_array(side, self._pair.id_type) for side in encoded)
        )
        windows = self._windows(ids)
        aligned = self._window_ends.values_of(
            pa.ListArray.from_arrays([0, len(windows)], windows)
        ).values
        ends = [
            pack_binary_array(unpack_binary_array(flags)[0], side)
            for flags, side in zip(aligned.flatten(), bounds)
        ]
        return pa.StructArray.from_arrays([*encoded, *ends], STORED_COLUMNS)

    def _windows(self, ids: tuple[np.ndarray, ...]) -> pa.Array:
        """Serialize each window as both sides' ids joined by a separator.

        Every text starts with a space, so windows never span texts.
        """
        candidates, offsets = [], []
        for side, lengths, has_leading_space in zip(
            ids, self._lengths, self._is_marked
        ):
            starts = np.cumulative_sum(lengths.take(side), include_initial=True)
            candidates.append(
                np.append(np.flatnonzero(has_leading_space.take(side)), len(side))
            )
            offsets.append(starts[candidates[-1]])
        side_counts = np.zeros(offsets[0][-1] + 1, np.uint8)
        for side in offsets:
            side_counts[side] += 1
        windows = (
            pack_binary_array(side, indices[side_counts[pos] == len(ids)])
            for side, indices, pos in zip(ids, candidates, offsets)
        )
        return pc.binary_join_element_wise(
            *windows, self._pair.id_type.type(self._separator).tobytes()
        )

    def _align_window(self, window: bytes) -> tuple[bytes, bytes]:
        ids = memoryview(window).cast(self._pair.id_type.char).tolist()
        separator_index, (a_lengths, b_lengths) = (
            ids.index(self._separator),
            self._length_lists,
        )
        a_ends = list(
            accumulate([a_lengths[token_id] for token_id in ids[:separator_index]])
        )
        b_ends = list(
            accumulate([b_lengths[token_id] for token_id in ids[separator_index + 1 :]])
        )
        shared_ends = set(a_ends).intersection(b_ends)
        return bytes([end in shared_ends for end in a_ends]), bytes(
            [end in shared_ends for end in b_ends]
        )


@dataclass(frozen=True)
class TokenBatch:
    """One side's token `ids` for a batch of texts, with the offsets that delimit each text and each group."""

    ids: np.ndarray
    text_bounds: np.ndarray
    group_bounds: np.ndarray

    @classmethod
    def of_both_sides(
        cls, batch: pa.RecordBatch, id_type: np.dtype
    ) -> list[TokenBatch]:
        """Build one `TokenBatch` per side from the `STORED_COLUMNS` of a record batch."""
        sides = []
        for side in SIDES:
            ids, text_bounds = unpack_binary_array(batch[f"{side}_ids"], id_type)
            ends, _ = unpack_binary_array(batch[f"{side}_ends"], bool)
            sides.append(
                cls(
                    ids.astype(np.int64),
                    text_bounds,
                    np.append(0, np.flatnonzero(ends) + 1),
                )
            )
        return sides

    def first_groups(self) -> np.ndarray:
        """Return the index of each text's first group, followed by the total group count."""
        return np.searchsorted(self.group_bounds, self.text_bounds)

    def per_token(self, group_values: np.ndarray) -> np.ndarray:
        """Repeat each group's value for every token in that group."""
        return np.repeat(group_values, np.diff(self.group_bounds))

    def distinct_members(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted, distinct (group, id) pairs and their counts."""
        group_keys = self.per_token(np.arange(len(self.group_bounds) - 1) << 32)
        pairs, counts = np.unique(group_keys | self.ids, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts


def format_groups(a: TokenBatch, b: TokenBatch, id_count: int) -> pa.Array:
    """Format each text's groups as a string such as `a1,a2|b1;a3|b2,b3`."""
    interleaved = np.empty(len(a.ids) + len(b.ids), np.int32)
    for side, other_side_offsets, delimiter_index in (
        (a, b.group_bounds[:-1], 1),
        (b, a.group_bounds[1:], 2),
    ):
        string_indices = 3 * side.ids
        string_indices[side.group_bounds[1:] - 1] += delimiter_index
        interleaved[
            np.arange(len(string_indices)) + side.per_token(other_side_offsets)
        ] = string_indices
    content, offsets = unpack_binary_array(
        _build_id_strings(id_count).take(interleaved)
    )
    return pc.ascii_rtrim(
        pack_binary_array(content, offsets[a.text_bounds + b.text_bounds]).view(
            pa.string()
        ),
        ";",
    )


def count_distinct_links(
    a: TokenBatch, b: TokenBatch, id_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's linked token pairs as sorted `a_id * id_count + b_id` keys, text indices and link counts.

    Ids are deduplicated within each group before the cross product, since a long run of one character can form a
    single group.
    """
    first_groups = a.first_groups()
    text_count = len(first_groups) - 1
    text_bits = text_count.bit_length()
    (a_groups, a_ids, a_counts), (b_groups, b_ids, b_counts) = (
        a.distinct_members(),
        b.distinct_members(),
    )
    b_bounds = find_run_bounds(b_groups)
    fanout = np.diff(b_bounds)[a_groups]
    text_indices = np.repeat(np.arange(text_count), np.diff(first_groups))[a_groups]
    b_indices = np.repeat(
        b_bounds[a_groups + 1] - np.cumsum(fanout), fanout
    ) + np.arange(fanout.sum())
    links = (
        np.repeat(a_ids * id_count << text_bits | text_indices, fanout)
        + (b_ids << text_bits)[b_indices]
    )
    weights = np.repeat(a_counts, fanout) * b_counts[b_indices]

    distinct_links, counts = np.unique(links, return_counts=True)
    repeated_indices = np.flatnonzero(weights > 1)
    np.add.at(
        counts,
        np.searchsorted(distinct_links, links[repeated_indices]),
        weights[repeated_indices] - 1,
    )
    return distinct_links >> text_bits, distinct_links & (1 << text_bits) - 1, counts


@cache
def _build_id_strings(id_count: int) -> pa.Array:
    return pa.array(
        [
            f"{token_id}{delimiter}"
            for token_id in range(id_count)
            for delimiter in ",|;"
        ]
    )
