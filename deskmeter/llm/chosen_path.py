"""Chosen Path trees for set similarity candidate generation (Christiani, Pagh and Sivertsen, 2018).

Each node uses its hash to sample 1 / threshold signature positions on average. For each position, it routes every
document to the child keyed by the document's MinHash value there. A pair at the similarity threshold therefore shares
one child on average, while less similar pairs are eventually separated. Splitting stops at small nodes and at dense
nodes, which no longer shrink and have highly similar members. Independent trees are added to reach the target recall.
"""

import math
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    collect_set,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from deskmeter.llm.batches import Batches, binary_to_matrix, slice_batches, map_batches
from deskmeter.llm.shingles import NUM_MINHASHES
from deskmeter.operators.joins import lookup_join
from deskmeter.workspace import (
    materialize_and_count,
    materialize_and_aggregate,
    materialize_as_table,
)

# Most documents are singletons after one level. The remaining few descend several levels per pass over the data.
_LEVELS_PER_PASS = 4
_DOCUMENTS_PER_BATCH = 2048


def compute_tree_count(
    num_documents: int, threshold: float, recall: float, leaf_size: int
) -> int:
    """Return the number of trees needed for a pair at the threshold to share a max-depth leaf with probability `recall`.

    Nodes that keep splitting shrink by a factor of `threshold` or more per level on average, which bounds the depth.
    Nearly all leaves are far shallower, so recall over a whole corpus is much higher.
    """
    depth = 1 + _LEVELS_PER_PASS
    if threshold < 1:
        depth = max(
            depth, math.ceil(math.log(max(num_documents, 1) / leaf_size, 1 / threshold))
        )
    frac_part, int_part = math.modf(1 / threshold)
    survival_prob = 1.0
    for _ in range(depth):
        miss_prob = 1 - threshold * survival_prob
        survival_prob = 1 - miss_prob**int_part * (
            1 - frac_part + frac_part * miss_prob
        )
    return (
        math.ceil(math.log(1 - recall, 1 - survival_prob)) if survival_prob < 1 else 1
    )


def assign_leaves(
    signatures_df: DataFrame,
    row_count: int,
    threshold: float,
    recall: float,
    leaf_size: int,
) -> DataFrame:
    """Return (leaf, doc_id) rows for leaves with at least two documents, with each leaf's `size` and `first_id`.

    `signatures_df` has `row_count` rows of (doc_id, signature). `first_id` is the minimum doc_id in the leaf. Only
    dense leaves exceed `leaf_size`.
    """
    roots = (
        struct(
            lit(tree_id).cast("long").alias("node"),
            lit(row_count).cast("long").alias("size"),
        )
        for tree_id in range(
            compute_tree_count(row_count, threshold, recall, leaf_size)
        )
    )
    frontier_df = signatures_df.select(
        "doc_id", "signature", array(*roots).alias("nodes")
    )
    levels, leaf_dfs = 1, []
    while True:
        members_df, branching_count = _descend_levels(
            frontier_df, levels, threshold, leaf_size
        )
        leaf_dfs.append(members_df.where(~col("branches")))
        if not branching_count:
            return reduce(DataFrame.union, leaf_dfs).select(
                col("node").alias("leaf"), "doc_id", "size", "first_id"
            )
        nodes_df = (
            members_df.where("branches")
            .groupBy("doc_id")
            .agg(collect_set(struct("node", "size")).alias("nodes"))
        )
        frontier_df = materialize_as_table(
            lookup_join(frontier_df.drop("nodes"), nodes_df, "doc_id", branching_count)
        )
        levels = _LEVELS_PER_PASS


def _descend_levels(
    frontier_df: DataFrame, levels: int, threshold: float, leaf_size: int
) -> tuple[DataFrame, int]:
    """Descend up to `levels` levels. Return the members of the end nodes and the count of rows with `branches` set."""
    visits_df = map_batches(
        frontier_df,
        partial(_visit_nodes, levels=levels, fan_out=1 / threshold),
        "doc_id long, node long, parent long, level long, size_at_start long, bits long",
    )
    agg_exprs = [count("*").alias("size"), F.min("doc_id").alias("first_id")]
    is_small = col("size") <= leaf_size
    is_dense = lit(False)
    if levels == 1:
        nodes_df = visits_df.groupBy("node").agg(*agg_exprs).where(col("size") > 1)
    else:
        nodes_df, node_count = materialize_and_count(
            visits_df.groupBy("node", "parent", "level", "size_at_start")
            .agg(*agg_exprs, _estimate_mean_similarity().alias("likeness"))
            .where((col("size") > 1) & (is_small | (col("level") == levels)))
        )
        leaves_df = nodes_df.where(is_small).select(col("node").alias("parent"))
        nodes_df = lookup_join(nodes_df, leaves_df, "parent", node_count, "left_anti")
        # Documents sharing a fraction `threshold` of their shingles stay in the same node at that rate per level.
        shrinks_slowly = col("size") >= col("size_at_start") * threshold**levels
        is_dense = shrinks_slowly & (col("likeness") >= threshold / (2 - threshold))
    should_branch = (~is_small & ~is_dense).alias("branches")
    end_nodes_df, node_count = materialize_and_count(
        nodes_df.select("node", "size", "first_id", should_branch)
    )
    members_df = lookup_join(
        visits_df.select("doc_id", "node"), end_nodes_df, "node", node_count
    )
    return materialize_and_aggregate(members_df, count_if("branches"))


def _estimate_mean_similarity() -> Column:
    """Return an aggregate estimating the mean similarity of four sampled members from 64 one-bit MinHashes each.

    Some path will inevitably sample only shingles from a shared passage. This estimate keeps such a node splitting
    when its members are only loosely related.
    """
    sample_keys = [
        when(col("bits").isNotNull(), F.hash("node", "doc_id", lit(seed)))
        for seed in (0, 1)
    ]
    samples = [
        agg_func("bits", sample_key)
        for sample_key in sample_keys
        for agg_func in (min_by, max_by)
    ]
    hamming_distances = [
        bit_count(left.bitwiseXOR(right)) for left, right in combinations(samples, 2)
    ]
    return 1 - sum(hamming_distances) / (32 * len(hamming_distances))


def _visit_nodes(batches: Batches, levels: int, fan_out: float) -> Batches:
    """Yield every node a document reaches up to `levels` below its `nodes`. Only the last level has `bits` set."""
    for batch in slice_batches(batches, _DOCUMENTS_PER_BATCH):
        minhashes = binary_to_matrix(batch["signature"], np.uint32)
        bits = np.packbits(minhashes[:, :64] & 1, axis=1).view(np.int64).ravel()
        row_idx = batch["nodes"].value_parent_indices().to_numpy()
        node, size = (
            batch["nodes"].flatten().field(name).to_numpy() for name in ("node", "size")
        )
        for level in range(1, levels + 1):
            parent_idx, branch_hash = _sample_branches(node.view(np.uint64), fan_out)
            row_idx = row_idx[parent_idx]
            size = size[parent_idx]
            parent = node[parent_idx]
            node = _splitmix64(
                branch_hash ^ minhashes[row_idx, branch_hash % NUM_MINHASHES]
            ).view(np.int64)
            level_bits = (
                bits[row_idx] if level == levels else pa.nulls(len(row_idx), pa.int64())
            )
            columns = [
                batch["doc_id"].take(row_idx),
                node,
                parent,
                np.full(len(row_idx), level),
                size,
                level_bits,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "node", "parent", "level", "size_at_start", "bits"]
            )


def _sample_branches(
    nodes: np.ndarray, fan_out: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into `nodes` and branch hashes, averaging `fan_out` per node and determined only by the node ID."""
    seeds = _splitmix64(nodes)
    node_idx, branch_idx = np.nonzero(
        np.arange(math.ceil(fan_out)) + (seeds / 2.0**64)[:, None] < fan_out
    )
    return node_idx, _splitmix64(seeds[node_idx] + branch_idx.astype(np.uint64))


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31
