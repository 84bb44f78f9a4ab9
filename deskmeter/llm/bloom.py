"""Bloom filters that let most rows skip a shuffle.

Each filter is sized for its key count, giving no false negatives and a false positive rate of about 0.5%. It is
hash-partitioned into shards of at most `spark.deskmeter.bloomBytes`, and a task holds only one shard at a time. Keys
are shuffled to their shard as 64-bit hashes, which determine the bits to set.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit, struct, xxhash64

from deskmeter.llm.batches import (
    Batches,
    pack_binary_array,
    unpack_binary_array,
    map_batches,
    map_column,
    find_run_bounds,
)
from deskmeter.operators.hot_keys import get_shuffle_partitions
from deskmeter.workspace import materialize_as_table

BLOOM_BYTES_CONFIG_KEY = "spark.deskmeter.bloomBytes"
DEFAULT_BLOOM_BYTES = 64 << 20

# Blocked Bloom filter: all bits for a key are in the same 64-bit word.
_BITS_PER_KEY = 5
_KEYS_PER_WORD = 4

# Broadcast shards are built in segments, each by a separate task.
_SEGMENT_WORDS = 1 << 12
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_key(value: Column) -> Column:
    """Return the `hash` column used as the filter key. Equal values must have the same type to hash equally."""
    return xxhash64(value).alias("hash")


def find_candidate_duplicates(hashes: DataFrame, row_count: int) -> DataFrame:
    """Return the distinct `hash` values that are duplicated among `row_count` rows, plus a few false positives.

    A hash is a candidate if it tests positive against a Bloom filter of all preceding hashes.
    """
    num_shards = max(
        get_shuffle_partitions(hashes),
        math.ceil(_required_words(row_count) / _max_shard_words(hashes)),
    )
    detect_duplicates = partial(
        _detect_duplicate_hashes,
        words=math.ceil(_required_words(row_count) / num_shards),
    )
    return _map_hash_partitions(
        hashes, num_shards, lambda _, chunks: detect_duplicates(chunks), "hash long"
    ).distinct()


def split_by_bloom_filter(
    df: DataFrame, value: Column, hashes: DataFrame, hash_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows whose `value` is definitely not in `hashes` and possible matches.

    The filter is sized for `hash_count` keys. If it has multiple shards, `df` is first written partitioned by shard.
    """
    spark = df.sparkSession
    shard_words = _max_shard_words(df)
    hash_col = col("hash")
    segment_words = min(_SEGMENT_WORDS, shard_words)
    segments_per_shard = min(
        shard_words // segment_words,
        math.ceil(_required_words(hash_count) / segment_words),
    )
    num_shards = math.ceil(
        _required_words(hash_count) / (segments_per_shard * segment_words)
    )
    segment_count = num_shards * segments_per_shard

    segments_df = _map_hash_partitions(
        hashes,
        segment_count,
        partial(_build_segment, words=segment_words),
        "number long, words binary",
    )
    segments_df = segments_df.withColumn(
        "shard", expr(f"number div {segments_per_shard}")
    )
    keyed_df = df.select(
        struct("*").alias("row"), hash_key(value), lit(0).alias("shard")
    )
    if num_shards > 1:
        segment_id = map_column(
            spark,
            hash_col,
            lambda keys: pa.array(_assign_partitions(keys.to_numpy(), segment_count)),
            "long",
        )
        keyed_df = materialize_as_table(
            keyed_df.withColumn("shard", floor(segment_id / segments_per_shard)),
            folders="shard",
        )
        segments_df = materialize_as_table(segments_df, folders="shard")

    absent_dfs, candidate_dfs = [], []
    for shard_id in range(num_shards):
        bits = np.zeros((segments_per_shard, segment_words), np.uint64)
        for segment in segments_df.where(col("shard") == shard_id).collect():
            bits[segment.number % segments_per_shard] = np.frombuffer(
                segment.words, np.uint64
            )
        probe = partial(
            _probe_filter,
            shard=spark.sparkContext.broadcast(bits),
            segment_count=segment_count,
        )
        shard_df = keyed_df.where(col("shard") == shard_id)
        might_contain = map_column(spark, hash_col, probe, "boolean")
        absent_dfs.append(shard_df.where(~might_contain).select("row.*"))
        candidate_dfs.append(shard_df.where(might_contain).select("row.*"))
    return reduce(DataFrame.union, absent_dfs), reduce(DataFrame.union, candidate_dfs)


def _required_words(key_count: int) -> int:
    return key_count // _KEYS_PER_WORD + 1


def _max_shard_words(df: DataFrame) -> int:
    return max(
        1,
        int(df.sparkSession.conf.get(BLOOM_BYTES_CONFIG_KEY, str(DEFAULT_BLOOM_BYTES)))
        // 8,
    )


def _assign_partitions(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Return the filter partition of each key, chosen independently of its bit positions within that partition."""
    return (
        (hashes.view(np.uint64) * np.uint64(_HASH_MULTIPLIER) >> 32) % num_partitions
    ).astype(np.int64)


def _get_bit_positions(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index (from the upper half of its hash) and bit mask (from the lower half)."""
    hashes = hashes.view(np.uint64)
    mask = np.zeros(len(hashes), np.uint64)
    for bit in range(_BITS_PER_KEY):
        mask |= np.uint64(1) << (hashes >> 6 * bit & 63)
    return (hashes >> 32) % words, mask


def _map_hash_partitions(
    hashes: DataFrame,
    num_partitions: int,
    func: Callable[[int, Iterator[np.ndarray]], Batches],
    schema: str,
) -> DataFrame:
    """Call `func` with each partition's ID and keys. Each input batch shuffles at most two copies of a key."""

    def partition_keys(batches: Batches) -> Batches:
        for batch in batches:
            keys, counts = np.unique(batch["hash"].to_numpy(), return_counts=True)
            keys = np.append(keys, keys[counts > 1])
            keys = keys[np.argsort(_assign_partitions(keys, num_partitions))]
            bounds = find_run_bounds(
                partition_ids := _assign_partitions(keys, num_partitions)
            )
            yield pa.record_batch(
                {
                    "part": partition_ids[bounds[:-1]],
                    "keys": pack_binary_array(keys, bounds),
                }
            )

    def process_partition(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield from func(
            group_key[0].as_py(),
            (unpack_binary_array(batch["keys"], np.int64)[0] for batch in batches),
        )

    partitioned_df = map_batches(
        hashes.select("hash"), partition_keys, "part long, keys binary"
    )
    return partitioned_df.groupBy("part").applyInArrow(process_partition, schema)


def _detect_duplicate_hashes(chunks: Iterator[np.ndarray], words: int) -> Batches:
    seen = np.zeros(words, np.uint64)
    for chunk in chunks:
        keys, counts = np.unique(chunk, return_counts=True)
        word_idx, mask = _get_bit_positions(keys, words)
        yield pa.record_batch(
            {"hash": keys[(counts > 1) | (seen[word_idx] & mask == mask)]}
        )
        np.bitwise_or.at(seen, word_idx, mask)


def _build_segment(number: int, chunks: Iterator[np.ndarray], words: int) -> Batches:
    bits = np.zeros(words, np.uint64)
    for chunk in chunks:
        np.bitwise_or.at(bits, *_get_bit_positions(chunk, words))
    yield pa.record_batch({"number": [number], "words": [bits.tobytes()]})


def _probe_filter(hashes: pa.Array, shard: Broadcast, segment_count: int) -> pa.Array:
    keys, (segments_per_shard, segment_words) = hashes.to_numpy(), shard.value.shape
    word_idx, mask = _get_bit_positions(keys, segment_words)
    return pa.array(
        shard.value[
            _assign_partitions(keys, segment_count) % segments_per_shard, word_idx
        ]
        & mask
        == mask
    )
