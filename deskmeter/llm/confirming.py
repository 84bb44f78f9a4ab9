"""Verify candidate links on full shingle sets, splitting neighbourhoods of any size into bounded-size tiles.

A small neighbourhood is a single tile. A large one is hash-partitioned into blocks, and its most central member, the
pivot, is replicated to every block. Members connected to the pivot within their block are already in one component,
which resolves large groups of near duplicates in linear time. Only the unresolved members still need to be compared
with the rest of the neighbourhood.

Most of those are pruned by the fraction of their shingles that occur in any other document. At threshold t, both sets
in a link need a shared fraction of at least t, and the smaller set needs 2t / (1 + t). Pages generated from the same
template, which are similar but below the threshold, are therefore never compared with each other.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    explode_outer,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from deskmeter.functions.values import coalesce_zero
from deskmeter.llm.batches import (
    Batches,
    unpack_binary_array,
    map_column,
    map_groups,
    iter_python_values,
)
from deskmeter.llm.classes import min_id_per_component, find_connected_components
from deskmeter.llm.shingles import find_similar_sets
from deskmeter.operators.joins import lookup_join
from deskmeter.workspace import (
    materialize_and_count,
    materialize_and_aggregate,
    materialize_as_table,
)

_SHINGLES_PER_BLOCK = 1_000_000
_ROUNDING_TOLERANCE = 1e-6

# Member kinds: connected to the pivot; unresolved and eligible as either set in a link; or only as the larger set.
_MEMBER_KINDS = _SETTLED, _EITHER_END, _LARGER_END = range(3)


def verify_candidate_links(
    members_df: DataFrame,
    row_count: int,
    sets_df: DataFrame,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Return (source, target) links that give the same components as comparing all pairs within each neighbourhood.

    `members_df` has `row_count` rows of (anchor, doc_id, n_shingles), each with its neighbourhood's `documents`,
    `shingles` and `pivot`. `sets_df` has the shingle `hashes` for each doc_id.
    """
    num_blocks = _required_blocks(col("documents"), col("shingles"), block_size)
    assigned_block = array(pmod(xxhash64("doc_id"), num_blocks))
    blocked_df = members_df.withColumn(
        "block",
        explode(
            when(col("doc_id") == col("pivot"), _index_range(num_blocks)).otherwise(
                assigned_block
            )
        ),
    )
    compared_df, unresolved_count = materialize_and_aggregate(
        _compare_within_tiles(
            blocked_df.withColumn("tile", xxhash64("anchor", "block")),
            2 * row_count,
            sets_df,
            threshold,
        ),
        count_if((num_blocks > 1) & ~col("with_pivot")),
    )
    links_df = compared_df.select("doc_id", "first_id")
    if unresolved_count:
        candidates_df = compared_df.where(
            (num_blocks > 1) & ((col("doc_id") != col("pivot")) | (col("block") == 0))
        )
        tile_id = xxhash64(
            "anchor", least("block", "partner"), greatest("block", "partner")
        )
        candidates_df = materialize_as_table(
            _classify_members(candidates_df, row_count, sets_df, threshold)
        )
        paired_df = _assign_block_pairs(candidates_df, row_count, block_size).select(
            tile_id.alias("tile"), "doc_id", "pivot"
        )
        links_df = links_df.union(
            _compare_within_tiles(
                *materialize_and_count(paired_df), sets_df, threshold
            ).select("doc_id", "first_id")
        )
    return links_df.toDF("source", "target")


def _classify_members(
    members_df: DataFrame, row_count: int, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Add each member's `kind` and drop members that cannot have a link."""
    member_sets_df = lookup_join(
        sets_df,
        members_df.select("doc_id").distinct(),
        "doc_id",
        row_count,
        "left_semi",
    )
    shared_fraction = col("shared") + _ROUNDING_TOLERANCE
    kind = (
        when(col("with_pivot"), _SETTLED)
        .when(shared_fraction >= 2 * threshold / (1 + threshold), _EITHER_END)
        .when(shared_fraction >= threshold, _LARGER_END)
    )
    classified_df = lookup_join(
        members_df, _compute_shared_fractions(member_sets_df), "doc_id", row_count
    ).withColumn("kind", kind)
    return classified_df.where(col("kind").isNotNull())


def _compute_shared_fractions(sets_df: DataFrame) -> DataFrame:
    """Compute `shared`, the fraction of a set's shingles that occur in other sets, taking the maximum per doc_id."""

    def to_list_array(hashes: pa.Array) -> pa.Array:
        shingles, offsets = unpack_binary_array(hashes, np.int64)
        return pa.ListArray.from_arrays(offsets, shingles)

    keyed_df = sets_df.withColumn("set", xxhash64("doc_id", "hashes"))
    unique_counts_df = (
        keyed_df.select(
            "set",
            explode_outer(
                map_column(
                    sets_df.sparkSession, col("hashes"), to_list_array, "array<long>"
                )
            ),
        )
        .groupBy("col")
        .agg(F.min("set").alias("set"), F.count("*").alias("holders"))
        .where(col("holders") == 1)
        .groupBy("set")
        .count()
    )
    sizes_df = keyed_df.select(
        "doc_id", "set", (length("hashes") / 8).alias("size")
    ).join(unique_counts_df, "set", "left")
    return sizes_df.groupBy("doc_id").agg(
        F.max(1 - try_divide(coalesce_zero("count"), "size")).alias("shared")
    )


def _assign_block_pairs(
    members_df: DataFrame, row_count: int, block_size: int
) -> DataFrame:
    """Partition each member kind into separate blocks, and replicate each member per `partner` block to compare with."""
    kind, num_blocks = col("kind"), col("blocks")
    blocks_per_kind = (
        _required_blocks(
            count_if(kind == k), F.sum(when(kind == k, col("n_shingles"))), block_size
        )
        for k in _MEMBER_KINDS
    )
    block_counts_df = members_df.groupBy("anchor").agg(
        array(*blocks_per_kind).alias("blocks")
    )
    other_kind = col("other_kind")
    return (
        lookup_join(members_df, block_counts_df, "anchor", row_count)
        .withColumn(
            "block",
            pmod(xxhash64("doc_id"), num_blocks[kind]) * len(_MEMBER_KINDS) + kind,
        )
        .withColumn("other_kind", explode(lit(list(_MEMBER_KINDS))))
        .where(
            (num_blocks[other_kind] > 0)
            & ((other_kind != kind) | (kind == _EITHER_END))
        )
        .withColumn("partner", explode(_index_range(num_blocks[other_kind])))
        .withColumn("partner", col("partner") * len(_MEMBER_KINDS) + other_kind)
    )


def _required_blocks(
    num_documents: Column, num_shingles: Column, block_size: int
) -> Column:
    return least(
        num_documents,
        ceil(greatest(num_documents / block_size, num_shingles / _SHINGLES_PER_BLOCK)),
    )


def _index_range(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _compare_within_tiles(
    df: DataFrame, max_rows: int, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Add `first_id`, the minimum doc_id connected to the row in its `tile`, and whether it is connected to the pivot."""
    tiled_df = lookup_join(sets_df, df, "doc_id", max_rows)
    verify = partial(
        _verify_tiles, threshold=Fraction(threshold).limit_denominator(1_000_000)
    )
    schema = f"{tiled_df.drop('tile', 'hashes').schema.toDDL()}, first_id long, with_pivot boolean"
    return map_groups(tiled_df, "tile", verify, schema)


def _verify_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, threshold: Fraction
) -> Batches:
    doc_ids = tiles["doc_id"].to_numpy()
    labels = np.empty(len(tiles), np.int64)
    for start, end in pairwise(bounds):
        shingle_sets = [
            np.frombuffer(hashes, np.uint64)
            for hashes in iter_python_values(tiles["hashes"][start:end])
        ]
        labels[start:end] = start + find_connected_components(
            len(shingle_sets), *find_similar_sets(shingle_sets, threshold)
        )
    with_pivot = np.isin(labels, labels[doc_ids == tiles["pivot"].to_numpy()])
    verified = tiles.drop_columns(["tile", "hashes"]).append_column(
        "first_id", pa.array(min_id_per_component(doc_ids, labels))
    )
    yield verified.append_column("with_pivot", pa.array(with_pivot))
