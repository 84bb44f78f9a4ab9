"""Token alignment between two tokenizers, for model distillation or transferring embeddings to a new vocabulary.

Both tokenizations of a text are split into groups at their shared token boundaries (byte offsets). Within a group,
every token on one side is linked to every token on the other. Texts are tokenized and aligned once, during the scan,
and materialized as token IDs.

Links are never shuffled in bulk. Counts are pre-aggregated per task. Count lookups use a size-bounded broadcast of the
most frequent pairs and join only the links of the remaining pairs, none of which can then be a hot key.
"""

from dataclasses import dataclass
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
    when,
)

from deskmeter.functions.values import coalesce_zero
from deskmeter.llm.batches import (
    Batches,
    map_text_slices,
    map_batches,
    map_column,
    iter_text_slices,
)
from deskmeter.llm.corpus import valid_utf8_text
from deskmeter.llm.token_groups import (
    SIDES,
    STORED_COLUMNS,
    Aligner,
    TokenBatch,
    count_distinct_links,
    format_groups,
)
from deskmeter.llm.tokenizer_pair import TokenizerPair, Vocabulary
from deskmeter.workspace import materialize_as_table

DEFAULT_BROADCAST_PAIRS = 1_000_000

# Compute links for about this many bytes of token IDs at a time so that the arrays fit in the CPU cache.
_SLICE_BYTES = 1 << 17

_SUPPORT_SCHEMA = "row long, doc_id long, n_links long, n_best long, count_sum long, rare array<struct<pair long, links long>>"


@dataclass(frozen=True)
class Alignment:
    """Token alignments for a set of documents. Each input row has a unique ID, `row`, the join key for the results."""

    stored: DataFrame
    id_type: np.dtype
    id_count: int

    def groups(self) -> DataFrame:
        """Return each row's token counts `n_a` and `n_b`, `n_groups`, and token ID `groups`, like `a1,a2|b1;a3|b2,b3`.

        A document without tokens gets zero counts and an empty string.
        """
        formatter = partial(
            _format_stored_groups, id_type=self.id_type, id_count=self.id_count
        )
        group_ends = replace(col("a_ends").cast("string"), lit("\0"))
        return self.stored.select(
            "row",
            "doc_id",
            *(length(f"{side}_ends").cast("long").alias(f"n_{side}") for side in SIDES),
            octet_length(group_ends).cast("long").alias("n_groups"),
            map_column(
                self.stored.sparkSession, struct(*STORED_COLUMNS), formatter, "string"
            ).alias("groups"),
        )

    @cached_property
    def pair_counts(self) -> DataFrame:
        """Count the `documents` per linked (`a_id`, `b_id`) pair. `is_best` flags the highest count for each `a_id`."""
        count_fn = partial(_count_pairs, id_type=self.id_type, id_count=self.id_count)
        partial_counts = map_batches(
            self.stored.select(*STORED_COLUMNS),
            count_fn,
            "a_id int, b_id int, documents long",
        )
        # Each window partition is bounded by the size of the second vocabulary.
        is_best = col("documents") == F.max("documents").over(
            Window.partitionBy("a_id")
        )
        totals = partial_counts.groupBy("a_id", "b_id").agg(
            F.sum("documents").alias("documents")
        )
        return materialize_as_table(totals.withColumn("is_best", is_best))

    def support(self, broadcast_pairs: int = DEFAULT_BROADCAST_PAIRS) -> DataFrame:
        """Return each row's `n_links`, `n_best` (links whose pair `is_best`) and `count_sum` (`documents` over all links).

        A document without tokens gets zeros. `broadcast_pairs` caps the broadcast size and does not affect the result.
        """
        pairs_df = self.pair_counts.select(
            (col("a_id").cast("long") * self.id_count + col("b_id")).alias("pair"),
            "documents",
            "is_best",
        )
        is_common = _is_frequent_pair(pairs_df, broadcast_pairs)
        lookup_table = pairs_df.where(is_common).toArrow().sort_by("pair")
        common = pairs_df.sparkSession.sparkContext.broadcast(
            [column.to_numpy() for column in lookup_table.columns]
        )
        lookup_fn = partial(
            _look_up, common=common, id_type=self.id_type, id_count=self.id_count
        )
        partial_support = materialize_as_table(
            map_batches(self.stored, lookup_fn, _SUPPORT_SCHEMA)
        )
        link_count = col("links")
        rare_support = (
            partial_support.select("row", inline("rare"))
            .join(pairs_df.where(~is_common).hint("merge"), "pair")
            .groupBy("row")
            .agg(
                F.sum(when(col("is_best"), link_count)).alias("best"),
                F.sum(link_count * col("documents")).alias("sum"),
            )
        )
        return partial_support.join(rare_support, "row", "left").select(
            "row",
            "doc_id",
            "n_links",
            (col("n_best") + coalesce_zero("best")).alias("n_best"),
            (col("count_sum") + coalesce_zero("sum")).alias("count_sum"),
        )


def align_tokenizers(
    docs: DataFrame, a_file: Path | str, b_file: Path | str
) -> Alignment:
    """Align two tokenizations of each text, adding a prefix space and treating special tokens as plain text.

    Each file is a byte-level BPE tokenizer in JSON or a SentencePiece model, and only the driver needs access to it.
    A text has no tokens if it is null or empty, or if either tokenization does not round-trip exactly. Long texts are
    not truncated. Duplicate rows and rows with a null ID each count as a document, pairs tied for best are all marked
    best, empty input gives empty output, and other columns are ignored.
    """
    spark = docs.sparkSession
    contents = (Path(a_file).read_bytes(), Path(b_file).read_bytes())
    tokenizers = TokenizerPair(*map(Vocabulary.load, contents))
    contents_bc = spark.sparkContext.broadcast(contents)
    stored_type = f"struct<{', '.join(f'{name}: binary' for name in STORED_COLUMNS)}>"
    aligned = map_text_slices(
        spark,
        valid_utf8_text(),
        lambda texts: _load_aligner(*contents_bc.value).align(texts),
        stored_type,
    )
    aligned_df = docs.select(col("doc_id").cast("long"), aligned.alias("aligned"))
    indexed_df = aligned_df.select(
        monotonically_increasing_id().alias("row"), "doc_id", "aligned.*"
    )
    id_count = max(len(vocabulary.spellings) for vocabulary in tokenizers.vocabularies)
    return Alignment(
        materialize_as_table(indexed_df, compression="zstd"),
        tokenizers.id_type,
        id_count,
    )


@lru_cache(maxsize=1)
def _load_aligner(a_content: bytes, b_content: bytes) -> Aligner:
    return Aligner(
        TokenizerPair(Vocabulary.load(a_content), Vocabulary.load(b_content))
    )


def _is_frequent_pair(pairs_df: DataFrame, limit: int) -> Column:
    """Return a predicate matching at most `limit` pairs. Every other pair has under 2 / `limit` of the total count."""
    bit_length = length(F.bin("documents"))
    for num_bits, count in sorted(
        pairs_df.groupBy(bit_length).count().collect(), reverse=True
    ):
        limit -= count
        if limit < 0:
            return bit_length > num_bits
    return lit(True)


def _split_batches(batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in iter_text_slices(batch["a_ids"], _SLICE_BYTES):
            yield batch[row_slice]


def _format_stored_groups(
    stored: pa.StructArray, id_type: np.dtype, id_count: int
) -> pa.Array:
    chunks = _split_batches([pa.RecordBatch.from_struct_array(stored)])
    return pa.concat_arrays(
        [
            format_groups(*TokenBatch.of_both_sides(chunk, id_type), id_count)
            for chunk in chunks
        ]
    )


def _count_pairs(batches: Batches, id_type: np.dtype, id_count: int) -> Batches:
    for batch in _split_batches(batches):
        pairs, _, _ = count_distinct_links(
            *TokenBatch.of_both_sides(batch, id_type), id_count
        )
        pairs, doc_counts = _runs(pairs)
        a_ids, b_ids = (ids.astype(np.int32) for ids in np.divmod(pairs, id_count))
        yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "documents": doc_counts})


def _look_up(
    batches: Batches, common: Broadcast, id_type: np.dtype, id_count: int
) -> Batches:
    """Aggregate each text's links against the broadcast pairs and emit the unmatched ones in the `rare` column."""
    common_pairs, common_doc_counts, common_is_best = common.value
    for batch in _split_batches(batches):
        pairs, text_indices, link_counts = count_distinct_links(
            *TokenBatch.of_both_sides(batch, id_type), id_count
        )
        unique_pairs, run_lengths = _runs(pairs)
        positions = np.searchsorted(common_pairs, unique_pairs)
        is_found = positions < len(common_pairs)
        is_found[is_found] = common_pairs[positions[is_found]] == unique_pairs[is_found]

        sums = np.zeros((3, len(batch)), np.int64)
        np.add.at(sums[0], text_indices, link_counts)
        for total, values in zip(sums[1:], (common_is_best, common_doc_counts)):
            weights = np.zeros(len(unique_pairs), np.int64)
            weights[is_found] = values[positions[is_found]]
            np.add.at(
                total, text_indices, link_counts * np.repeat(weights, run_lengths)
            )

        rare_indices = np.flatnonzero(np.repeat(~is_found, run_lengths))
        rare_indices = rare_indices[np.argsort(text_indices[rare_indices])]
        rare_links = pa.ListArray.from_arrays(
            np.searchsorted(text_indices[rare_indices], np.arange(len(batch) + 1)),
            pa.StructArray.from_arrays(
                [pairs[rare_indices], link_counts[rare_indices]], ["pair", "links"]
            ),
        )
        column_names = ["row", "doc_id", "n_links", "n_best", "count_sum", "rare"]
        yield pa.record_batch(
            [batch["row"], batch["doc_id"], *sums, rare_links], column_names
        )


def _runs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode sorted `pairs`, returning the distinct values and their counts."""
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[starts], np.diff(starts, append=len(pairs))
