"""Near-duplicate embedding detection: an exact cosine similarity self-join using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. Spark builds the top level of the index: each vector is assigned to the
nearest centre in a bounded sample, the covering radius of each resulting cell is computed, and large cells are
hash-partitioned into blocks. Each block is indexed by a cover tree. The join then runs in two phases. The first
compares outlines (trees truncated at small balls) to find which balls may match which other blocks. The second shuffles
only those subtrees and traverses them down to individual points.

Both phases group blocks into bundles: a tree is sent once to each bundle that contains a candidate block for it, and a
task processes a pair of bundles. Nearly all outlines are compared, so the first phase is quadratic in the number of
balls, while the second scales with the number of links (similar pairs). No exact bound can prune vectors that are
uniformly distributed over many dimensions: each then becomes its own ball.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    exists,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from deskmeter.functions.values import coalesce_zero
from deskmeter.llm.batches import (
    Batches,
    binary_to_matrix,
    slice_batches,
    map_batches,
    map_groups,
)
from deskmeter.llm.classes import (
    build_duplicate_edges,
    min_id_per_component,
    find_connected_components,
    add_component_ids,
)
from deskmeter.llm.cover_tree import (
    DISTANCE_TOLERANCE,
    CoverTree,
    ScaledVectors,
    chord_distance,
)
from deskmeter.operators.joins import lookup_join
from deskmeter.operators.temporal import combine
from deskmeter.workspace import (
    materialize_and_count,
    materialize_and_aggregate,
    materialize_as_table,
)

DEFAULT_THRESHOLD = 0.9
DEFAULT_BLOCK_SIZE = 4096

# Maximum number of sampled centres. Only affects partitioning: every vector is indexed and the results are the same.
MAX_CELLS = 2048

_CELLS_PER_FULL_BLOCK = 1.25
_OUTLINE_RADIUS = 0.5
_ROWS_PER_BATCH = 256
_ALL = slice(None)
_BLOCK_TREE_SCHEMA = "block long, cell long, tree binary, outline binary, balls long"
_ROUTED_TREE_SCHEMA = "pair long, block long, partners array<long>, tree binary"

# Maximum number of vector elements in a multi-block bundle (32 MiB in double precision).
_ENTRIES_PER_BUNDLE = 1 << 22

LinkReporter = Callable[[CoverTree, CoverTree, np.ndarray], pa.RecordBatch]


def find_similar_vectors(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return vec_id, n_links, component_id and kept for each (vec_id, embedding) row.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold`. Each connected
    component is identified by its smallest vec_id, and that row is kept. A row has no links if its id is null, or its
    vector is null, empty, all zeros or contains a null or non-finite element. Vectors of different dimensions are never
    linked. Duplicate rows are all returned and are linked like any identical vectors. Empty input returns no rows.
    """
    fingerprinted, distinct_vectors, distinct_count = _deduplicate_vectors(vectors)
    link_summaries = materialize_as_table(
        _run_similarity_join(
            distinct_vectors,
            threshold,
            block_size,
            _summarize_links,
            "number long, vec_id long, links long, first_id long",
        )
    )
    star_edges = link_summaries.where(col("vec_id") != col("first_id")).select(
        "vec_id", "first_id"
    )
    valid_rows = fingerprinted.where(col("fingerprint").isNotNull())
    edges = build_duplicate_edges(
        valid_rows, distinct_vectors, "vec_id", distinct_count
    ).union(star_edges)

    link_totals = link_summaries.groupBy("number").agg(F.sum("links").alias("links"))
    link_counts = distinct_vectors.join(link_totals, "number", "left").select(
        "fingerprint", (col("copies") - 1 + coalesce_zero("links")).alias("n_links")
    )
    with_link_counts = lookup_join(
        valid_rows,
        link_counts.where(col("n_links") > 0),
        "fingerprint",
        distinct_count,
        "left",
    )
    all_rows = combine(
        with_link_counts, fingerprinted.where(col("fingerprint").isNull())
    )
    return add_component_ids(
        all_rows.select("vec_id", coalesce_zero("n_links").alias("n_links")),
        "vec_id",
        edges,
    )


def find_similar_vector_pairs(
    vectors: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Return each similar pair of distinct vectors once, as (vec_id, other_id). Duplicates use their smallest id."""
    _, distinct_vectors, _ = _deduplicate_vectors(vectors)
    return _run_similarity_join(
        distinct_vectors,
        threshold,
        block_size,
        _emit_pairs,
        "vec_id long, other_id long",
    )


def blocks_per_bundle(blocks: int, entries_per_block: int, cores: int) -> int:
    """Return the largest bundle size that fits in a task while leaving a pair of bundles for every core.

    Bundling reduces the tree shuffle by this factor and does not affect the results.
    """
    min_bundles = math.ceil(math.sqrt(2 * cores))
    return max(1, min(blocks // min_bundles, _ENTRIES_PER_BUNDLE // entries_per_block))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Return all rows with a `fingerprint` (null if invalid), the numbered distinct vectors, and the distinct count."""
    embedding = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & forall(embedding, lambda x: F.abs(x) < math.inf)
        & exists(embedding, lambda x: x != 0)
    )
    fingerprint = concat_ws(
        ":", *(F.hex(xxhash64(lit(seed), embedding)) for seed in (0, 1))
    )
    fingerprinted = vectors.select(
        col("vec_id").cast("long"),
        embedding,
        when(is_valid, fingerprint).alias("fingerprint"),
    )
    distinct_vectors = (
        fingerprinted.where(col("fingerprint").isNotNull())
        .groupBy("fingerprint", "embedding")
        .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        .withColumn("number", monotonically_increasing_id())
    )
    return fingerprinted.drop("embedding"), *materialize_and_count(distinct_vectors)


@dataclass(frozen=True)
class _CellIndex:
    """Index of each cell's bounding ball and block range.

    Cell c lies within `radii[c]` of `centres[c]` and spans blocks `first_block[c]` to `first_block[c + 1]` (exclusive).
    """

    centres: ScaledVectors
    radii: np.ndarray
    first_block: np.ndarray

    def blocks_in_reach(self, cell: int, threshold: float) -> np.ndarray:
        """Return the candidate blocks that may contain a match for a vector in `cell`."""
        min_distances = (
            chord_distance(
                self.centres.cosines(np.array([cell]), self.centres, _ALL)[0]
            )
            - self.radii[cell]
            - self.radii
        )
        return np.flatnonzero(
            np.repeat(
                min_distances <= chord_distance(threshold) + DISTANCE_TOLERANCE,
                np.diff(self.first_block),
            )
        )


def _run_similarity_join(
    distinct_vectors: DataFrame,
    threshold: float,
    block_size: int,
    report: LinkReporter,
    schema: str,
) -> DataFrame:
    """Self-join the vectors of each dimension separately, applying `report` to the links of each pair of blocks."""
    dimension_counts = (
        distinct_vectors.groupBy(F.size("embedding"))
        .count()
        .where(col("count") > 1)
        .collect()
    )
    results = [distinct_vectors.sparkSession.createDataFrame([], schema)]
    cores = distinct_vectors.sparkSession.sparkContext.defaultParallelism
    for dimension, vector_count in dimension_counts:
        partitioned, cells = _partition_vectors(
            distinct_vectors.where(F.size("embedding") == dimension),
            vector_count,
            block_size,
        )
        block_trees, max_balls = materialize_and_aggregate(
            map_groups(partitioned, "block", _build_block_trees, _BLOCK_TREE_SCHEMA),
            F.max("balls"),
        )
        outlines_per_bundle, trees_per_bundle = (
            blocks_per_bundle(
                int(cells.first_block[-1]), point_count * dimension, cores
            )
            for point_count in (max_balls, block_size)
        )
        route = partial(
            _route_outlines,
            cells=cells,
            threshold=threshold,
            bundle_size=outlines_per_bundle,
        )
        outlines = map_batches(
            block_trees.select("block", "cell", "outline"), route, _ROUTED_TREE_SCHEMA
        )
        compare_outlines = partial(
            _compare_trees,
            threshold=threshold - DISTANCE_TOLERANCE,
            report=_build_point_requests,
        )
        requests = map_groups(
            outlines,
            "pair",
            compare_outlines,
            "block long, partner long, wanted binary",
        )
        route = partial(_route_subtrees, bundle_size=trees_per_bundle)
        subtrees = map_groups(
            combine(block_trees.select("block", "tree"), requests),
            "block",
            route,
            _ROUTED_TREE_SCHEMA,
        )
        results.append(
            map_groups(
                subtrees,
                "pair",
                partial(_compare_trees, threshold=threshold, report=report),
                schema,
            )
        )
    return reduce(DataFrame.union, results)


def _partition_vectors(
    vectors: DataFrame, vector_count: int, block_size: int
) -> tuple[DataFrame, _CellIndex]:
    """Assign each vector a `cell` and a `block`, and return the result with the cell index."""
    cell_count = min(
        MAX_CELLS, math.ceil(_CELLS_PER_FULL_BLOCK * vector_count / block_size)
    )
    sample = (
        vectors.orderBy(xxhash64("fingerprint"))
        .limit(cell_count)
        .select("embedding")
        .toArrow()
    )
    centres = ScaledVectors(_to_matrix(sample["embedding"].combine_chunks()))

    def assign_cells(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _ROWS_PER_BATCH):
            cosines = ScaledVectors(_to_matrix(batch["embedding"])).cosines(
                _ALL, centres, _ALL
            )
            with_cell = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
            yield with_cell.append_column(
                "distance", pa.array(chord_distance(cosines.max(axis=1)))
            )

    schema = f"{vectors.schema.toDDL()}, cell long, distance double"
    assigned = materialize_as_table(map_batches(vectors, assign_cells, schema))
    sizes = np.zeros(len(sample), np.int64)
    radii = np.zeros(len(sample))
    for cell, size, radius in (
        assigned.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        sizes[cell], radii[cell] = size, radius
    blocks_per_cell = -(-sizes // block_size)
    first_block = np.cumulative_sum(blocks_per_cell, include_initial=True)
    block = lit(first_block)[col("cell")] + pmod(
        xxhash64("fingerprint"), lit(blocks_per_cell)[col("cell")]
    )
    return assigned.withColumn("block", block), _CellIndex(centres, radii, first_block)


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _build_block_trees(vectors: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    """Build each block's cover tree and outline, prepending the block id to the tags of the outline's balls."""
    for start, end in pairwise(bounds):
        rows = vectors[start:end]
        tags = np.column_stack(
            [rows[name].to_numpy() for name in ("number", "vec_id", "copies")]
        )
        tree = CoverTree.build(_to_matrix(rows["embedding"]), tags)
        outline = tree.outline(_OUTLINE_RADIUS)
        outline = replace(
            outline, tags=np.insert(outline.tags, 0, rows["block"][0].as_py(), axis=1)
        )
        tree_columns = {
            "tree": [tree.to_bytes()],
            "outline": [outline.to_bytes()],
            "balls": [len(outline.points)],
        }
        yield pa.record_batch(
            {"block": rows["block"][:1], "cell": rows["cell"][:1], **tree_columns}
        )


def _route_outlines(
    batches: Batches, cells: _CellIndex, threshold: float, bundle_size: int
) -> Batches:
    for batch in slice_batches(batches, 1):
        block, cell, outline = (column[0].as_py() for column in batch.columns)
        candidate_blocks = cells.blocks_in_reach(cell, threshold)
        for bundle in np.unique(candidate_blocks // bundle_size):
            yield _build_routed_tree(
                outline,
                block,
                candidate_blocks[candidate_blocks // bundle_size == bundle],
                bundle_size,
            )


def _build_point_requests(
    left: CoverTree, right: CoverTree, linked: np.ndarray
) -> pa.RecordBatch:
    """For each of the two outlines, build a bitmask of the points in its block that the `partner` block needs."""
    requests = []
    for outline, other_outline, candidate_pairs in (
        (left, right, linked),
        (right, left, linked.T),
    ):
        (block, starts, stops), partner = outline.tags.T, int(other_outline.tags[0, 0])
        is_requested = candidate_pairs.any(axis=1) | (block == partner) & (
            stops - starts > 1
        )
        if is_requested.any():
            bitmask = np.packbits(np.repeat(is_requested, stops - starts)).tobytes()
            requests.append(
                {"block": int(block[0]), "partner": partner, "wanted": bitmask}
            )
    return pa.RecordBatch.from_pylist(
        requests, pa.schema({"block": "int64", "partner": "int64", "wanted": "binary"})
    )


def _route_subtrees(
    rows: pa.RecordBatch, bounds: np.ndarray, bundle_size: int
) -> Batches:
    """Send each bundle a subtree containing only the points that its blocks requested."""
    for start, end in pairwise(bounds):
        group = rows[start:end]
        tree = CoverTree.from_bytes(group["tree"].drop_null()[0].as_py())
        partners = group["partner"].drop_null().to_numpy()
        requests = group["wanted"].drop_null()
        for bundle in np.unique(partners // bundle_size):
            in_bundle = partners // bundle_size == bundle
            bitmask = np.bitwise_or.reduce(
                binary_to_matrix(requests.filter(in_bundle), np.uint8)
            )
            is_requested = np.unpackbits(bitmask, count=len(tree.points)).astype(bool)
            subtree = (
                tree
                if is_requested.all()
                else CoverTree.build(tree.points[is_requested], tree.tags[is_requested])
            )
            yield _build_routed_tree(
                subtree.to_bytes(),
                group["block"][0].as_py(),
                partners[in_bundle],
                bundle_size,
            )


def _build_routed_tree(
    tree_bytes: bytes, block: int, other_blocks: np.ndarray, bundle_size: int
) -> pa.RecordBatch:
    """Build a tree row keyed by the `pair` of its own bundle and the bundle of `other_blocks`.

    For any two blocks, only the lower-numbered one lists the other in `partners`.
    """
    low, high = sorted((block // bundle_size, int(other_blocks[0]) // bundle_size))
    partners = pa.array([other_blocks[other_blocks >= block]], pa.list_(pa.int64()))
    return pa.record_batch(
        {
            "pair": [low << 32 | high],
            "block": [block],
            "partners": partners,
            "tree": [tree_bytes],
        }
    )


def _compare_trees(
    trees: pa.RecordBatch, bounds: np.ndarray, threshold: float, report: LinkReporter
) -> Batches:
    for start, end in pairwise(bounds):
        blocks = trees["block"][start:end].to_pylist()
        trees_by_block = dict(zip(blocks, trees["tree"][start:end]))
        for block, partners in zip(blocks, trees["partners"][start:end].to_pylist()):
            left = CoverTree.from_bytes(trees_by_block[block].as_py())
            # Rounding can make cell pruning asymmetric, leaving a partner missing; such cells are too far apart to match.
            for partner in sorted(trees_by_block.keys() & partners):
                right = (
                    left
                    if partner == block
                    else CoverTree.from_bytes(trees_by_block[partner].as_py())
                )
                linked = left.links(right, threshold)
                yield report(
                    left, right, np.triu(linked, 1) if partner == block else linked
                )


def _emit_pairs(
    left: CoverTree, right: CoverTree, linked: np.ndarray
) -> pa.RecordBatch:
    rows, columns = np.nonzero(linked)
    pair_ids = np.sort([left.tags[rows, 1], right.tags[columns, 1]], axis=0)
    return pa.record_batch({"vec_id": pair_ids[0], "other_id": pair_ids[1]})


def _summarize_links(
    left: CoverTree, right: CoverTree, linked: np.ndarray
) -> pa.RecordBatch:
    """Return each linked vector's count of linked rows and its component's smallest id, within this pair of blocks."""
    vector_numbers, vec_ids, copy_counts = np.concatenate([left.tags, right.tags]).T
    link_counts = np.zeros(len(vector_numbers), np.int64)
    components = np.arange(len(vector_numbers))
    for offset in range(0, len(linked), _ROWS_PER_BATCH):
        rows, columns = divmod(
            np.flatnonzero(linked[offset : offset + _ROWS_PER_BATCH]), linked.shape[1]
        )
        rows = rows + offset
        columns = columns + len(linked)
        np.add.at(link_counts, rows, copy_counts[columns])
        np.add.at(link_counts, columns, copy_counts[rows])
        components = find_connected_components(
            len(components), components[rows], components[columns]
        )[components]
    summary = {
        "number": vector_numbers,
        "vec_id": vec_ids,
        "links": link_counts,
        "first_id": min_id_per_component(vec_ids, components),
    }
    return pa.record_batch(summary).filter(link_counts > 0)
