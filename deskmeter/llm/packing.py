"""Pack document chunks into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each chunk is placed to minimize the sum of all
N(g)². This keeps a wide range of gap sizes available, so later chunks can fill one exactly. Chunks are placed
longest first, and a new sequence is opened only when the chunk fits in no open one.

Shards are packed independently, which wastes about one sequence per shard. Spark sorts each shard and streams its
chunks through the packer, which keeps only the gaps of the open sequences in memory.
"""

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from deskmeter.llm.batches import map_column_partitions
from deskmeter.llm.running_totals import add_row_index
from deskmeter.llm.tokenizing import tokenize_into_chunks
from deskmeter.operators.hot_keys import get_shuffle_partitions

# The default shard size wastes about 0.1% of sequences. The maximum bounds the number of gaps a packer keeps in memory.
DOCUMENTS_PER_SHARD = 4096
_MAX_DOCUMENTS_PER_SHARD = 1 << 20

_PIECE_BITS = 22
_NO_SEQUENCE = np.iinfo(np.int64).max


class SequencePacker:
    """Online bin packer that places one chunk at a time, breaking ties by tightest fit."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._counts = np.zeros(capacity + 1, np.int64)
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        self._content: Hashable = None
        self._holding_content: list[tuple[int, int]] = []

    def place(
        self, length: int, new_id: int, content_key: Hashable = None
    ) -> tuple[int, int]:
        """Place a chunk and return its sequence id and offset. `new_id` is used if a new sequence is opened.

        Consecutive chunks with the same non-null `content_key` are placed in different sequences.
        """
        if not 1 <= length <= self._capacity:
            raise ValueError(
                f"the length of a piece must be from 1 to {self._capacity}"
            )
        if content_key is None or content_key != self._content:
            for sequence_id, gap in self._holding_content:
                self._counts[gap] += 1
                self._with_gap[gap].append(sequence_id)
            self._content, self._holding_content = content_key, []

        # Shrinking a gap from g to g - length adds 2 (N(g - length) - N(g)) + 2 to the cost, minus 1 for an exact fit.
        old_gap_counts = self._counts[length:]
        new_gap_counts = self._counts[: self._capacity + 1 - length]
        cost_delta = 2 * (new_gap_counts - old_gap_counts) + 2
        cost_delta[0] -= 1
        gap = length + int(
            np.where(old_gap_counts > 0, cost_delta, _NO_SEQUENCE).argmin()
        )
        if self._counts[gap]:
            self._counts[gap] -= 1
            sequence_id = self._with_gap[gap].pop()
        else:
            gap, sequence_id = self._capacity, new_id
        if gap > length:
            self._holding_content.append((sequence_id, gap - length))
        return sequence_id, self._capacity - gap


def pack_documents(
    docs: DataFrame, tokenizer_file: Path | str, capacity: int, end_id: int
) -> DataFrame:
    """Return the rows of `tokenize_into_chunks`, including token ids, with the placement assigned by `pack_pieces`."""
    return pack_pieces(
        tokenize_into_chunks(docs, tokenizer_file, capacity, end_id),
        capacity,
        compute_shard_count(docs),
    )


def pack_in_order(
    docs: DataFrame,
    tokenizer_file: Path | str,
    capacity: int,
    end_id: int,
    shard_size: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Like `pack_documents`, but sequences follow the stored document order, such as that of a data mix.

    Each chunk also carries its document's row index as `place`. A shard is `shard_size` consecutive documents, and
    sequence ids increase with the `place` of their first chunk. Rows sharing a doc_id are all packed, but a sequence
    never contains the same chunk twice. Null text is treated as empty, empty input yields empty output, and other
    columns are ignored.
    """
    indexed_docs = add_row_index(docs, "doc_id", "text")
    chunks = tokenize_into_chunks(
        indexed_docs, tokenizer_file, capacity, end_id, carried=["place"]
    )
    shard = expr(f"place div {shard_size}")
    content_key = when(col("doc_id").isNotNull(), xxhash64("doc_id", "piece"))
    new_id = shiftleft("place", _PIECE_BITS) + col("piece")
    sharded = chunks.repartition(get_shuffle_partitions(docs), shard)
    return _pack_sorted_pieces(
        sharded.sortWithinPartitions(shard, desc("length"), content_key, new_id),
        capacity,
        shard,
        new_id,
        content_key,
    )


def compute_shard_count(docs: DataFrame) -> int:
    """Return the number of shards for packing `docs`: one per shuffle partition, clamped by the shard size limits."""
    doc_count = max(1, docs.count())
    min_shards = math.ceil(doc_count / _MAX_DOCUMENTS_PER_SHARD)
    max_shards = math.ceil(doc_count / DOCUMENTS_PER_SHARD)
    return min(max(get_shuffle_partitions(docs), min_shards), max_shards)


def pack_pieces(chunks: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Add or replace each chunk's `sequence_id` and `offset`. Chunks in a sequence are contiguous from offset 0.

    Every row needs a doc_id, a `piece` and a `length` from 1 to `capacity`; any other length raises an error. Other
    columns are passed through. Duplicate rows are each placed, ties are broken by a hash of the ids, and empty input
    yields empty output.
    """
    # Round-robin partitioning avoids key skew, and the sort keeps the packing deterministic across task retries.
    sharded = chunks.drop("sequence_id", "offset").repartition(shards)
    sorted_chunks = sharded.sortWithinPartitions(
        desc("length"), xxhash64("doc_id", "piece")
    )
    return _pack_sorted_pieces(
        sorted_chunks,
        capacity,
        lit(0),
        monotonically_increasing_id(),
        lit(None).cast("long"),
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate packed chunks into one row per sequence: `length`, `ids` and the (offset, doc_id, piece) of its `parts`.

    The number of chunks per sequence is bounded by the capacity. Null ids are propagated, empty input yields empty
    output, and other columns are ignored.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "piece", "ids")))
    return packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        aggregate(
            parts["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
        ).alias("ids"),
        transform(parts, lambda part: part.dropFields("ids")).alias("parts"),
    )


def _pack_sorted_pieces(
    sorted_chunks: DataFrame,
    capacity: int,
    shard: Column,
    new_id: Column,
    content_key: Column,
) -> DataFrame:
    """Pack chunks that are already sorted by shard and descending length. Their token ids stay in the JVM."""

    def pack_partition(batches: Iterator[pa.StructArray]) -> Iterator[pa.StructArray]:
        current_shard = packer = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            for row_index, (shard, *chunk_args) in enumerate(
                zip(*(field.to_pylist() for field in batch.flatten()))
            ):
                if shard != current_shard:
                    current_shard = shard
                    packer = SequencePacker(capacity)
                placements[:, row_index] = packer.place(*chunk_args)
            yield pa.StructArray.from_arrays(
                list(placements), ["sequence_id", "offset"]
            )

    packer_input = struct(shard, coalesce("length", lit(0)), new_id, content_key)
    placement = map_column_partitions(
        sorted_chunks.sparkSession,
        col("step"),
        pack_partition,
        "struct<sequence_id: long, offset: long>",
    )
    with_packer_input = sorted_chunks.select(
        struct("*").alias("row"), packer_input.alias("step")
    )
    return with_packer_input.select("row", placement.alias("place")).select(
        "row.*", "place.*"
    )
