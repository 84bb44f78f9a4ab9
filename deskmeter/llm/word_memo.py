"""Memoization of expensive per-word functions, since most words in a corpus occur many times."""

from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmeter.llm.batches import iter_python_values


class WordCache:
    """Maps lists of words to lists of values, calling `compute` once for each uncached word.

    When the cache exceeds `max_bytes`, the newest half is evicted, since frequent words tend to be cached early.
    """

    def __init__(
        self,
        compute: Callable[[Any], Any],
        value_type: pa.DataType,
        max_bytes: int = 24 << 20,
        word_type: pa.DataType = pa.string(),
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([], word_type)
        self._values = pa.array([], value_type)

    def values_of(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the value for each word, preserving the shape of `word_lists`."""
        words = word_lists.values.dictionary_encode()
        dictionary_indices = pc.index_in(self._words, value_set=words.dictionary)
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        cache_indices[dictionary_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            dictionary_indices.is_valid()
        ).to_numpy()

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.dictionary.take(cache_misses)
        new_values = pa.array(
            map(self._compute, iter_python_values(new_words)), self._values.type
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, new_values])

        values = pa.ListArray.from_arrays(
            word_lists.offsets,
            self._values.take(cache_indices[words.indices.to_numpy()]),
        )
        while self._words.nbytes + self._values.nbytes > self._max_bytes:
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        return values
