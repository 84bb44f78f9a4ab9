"""Sentence splitting and word feature extraction for a batch of texts."""

import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deskmeter.llm.batches import iter_python_values
from deskmeter.llm.noisy_or import Bags

# Matches are contiguous, so their offsets can be derived from their lengths.
_SENTENCE = re.compile(r"[^.!?\n]++[.!?\s]*+|[.!?\s]++")

# A word's features are the word itself and its prefixes, which its inflections and compounds share.
_STEM_LENGTHS = (4, 5, 6, 7)


class Sentences:
    """A batch of documents split into sentences at terminal punctuation and line breaks.

    Sentence i is `texts[i]` and belongs to document `document_of[i]`.
    """

    def __init__(self, documents: pa.Array):
        sentence_lists = pa.array(
            map(_SENTENCE.findall, iter_python_values(documents)), pa.list_(pa.string())
        )
        self.texts = sentence_lists.values
        self.document_of = sentence_lists.value_parent_indices().to_numpy()
        self._first_of_document = sentence_lists.offsets.to_numpy()
        tokens = pc.ascii_split_whitespace(self.texts)
        self._sentence_of_token = tokens.value_parent_indices().to_numpy()
        self._tokens = tokens.values.dictionary_encode()

    def starts(self) -> np.ndarray:
        """Return each sentence's start offset within its document, in code points."""
        offsets = np.cumulative_sum(
            pc.utf8_length(self.texts).to_numpy(), include_initial=True
        )
        return offsets[:-1] - offsets[self._first_of_document[self.document_of]]

    def all_features(self) -> pa.Array:
        """Return the distinct features in the batch."""
        return pc.unique(self._token_features[1])

    def bags(self, vocabulary: pa.Array) -> Bags:
        """Return the `vocabulary` features present in each sentence. Repeats within a sentence count once."""
        token_ids, features = self._token_features
        feature_ids = pc.index_in(features, value_set=vocabulary)
        token_ids = token_ids[feature_ids.is_valid().to_numpy(zero_copy_only=False)]
        feature_ids = feature_ids.drop_null()
        order = np.argsort(token_ids)
        offsets = np.searchsorted(
            token_ids[order], np.arange(len(self._tokens.dictionary) + 1)
        )
        features_per_token = pa.ListArray.from_arrays(
            offsets, feature_ids.take(order)
        ).take(self._tokens.indices)
        sentence_ids = self._sentence_of_token[
            features_per_token.value_parent_indices().to_numpy()
        ]
        pairs = distinct_pairs(sentence_ids, features_per_token.values.to_numpy())
        return Bags(len(self._first_of_document) - 1, self.document_of, *pairs)

    @cached_property
    def _token_features(self) -> tuple[np.ndarray, pa.Array]:
        """Parallel arrays of token ids and features. Case and punctuation are normalized once per distinct token."""
        word_lists = pc.split_pattern_regex(
            pc.utf8_lower(self._tokens.dictionary), r"[^\pL\pM\pN]+"
        )
        words = word_lists.values
        token_ids = word_lists.value_parent_indices().to_numpy()
        lengths = pc.utf8_length(words).to_numpy()
        feature_token_ids = [token_ids[lengths > 0]]
        features = [words.filter(lengths > 0)]
        for length in _STEM_LENGTHS:
            feature_token_ids.append(token_ids[lengths >= length])
            stems = pc.utf8_slice_codeunits(words.filter(lengths >= length), 0, length)
            features.append(pc.binary_join_element_wise(stems, "-", ""))
        return np.concatenate(feature_token_ids), pa.concat_arrays(features)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort the element-wise pairs of two arrays of non-negative integers below 2^31."""
    pairs = np.sort(first.astype(np.int64) << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
