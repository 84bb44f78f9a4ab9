"""Test embedding similarity search against a brute-force all-pairs comparison."""

import math
from collections import Counter

import numpy as np
import pytest

from deskmeter.llm.cover_tree import CoverTree, ScaledVectors, chord_distance
from deskmeter.llm.embedding_dedup import (
    blocks_per_bundle,
    find_similar_vectors,
    find_similar_vector_pairs,
)
from tests.comparison import create_df, collect_rows
from tests.llm.made_up import with_conflicting_columns
from tests.task_metrics import measured_work

pytestmark = pytest.mark.overlap


def _generate_clustered_vectors(seed, count, width):
    """Generate vectors with a third in one dense cluster and the rest around 12 centers with varying spread."""
    rng = np.random.default_rng(seed)
    in_dense_cluster = np.arange(count) % 3 == 0
    centers = rng.normal(size=(13, width))[
        np.where(in_dense_cluster, 12, rng.integers(12, size=count))
    ]
    noise_scale = np.where(in_dense_cluster, 0.01, rng.uniform(0, 0.8, count))
    return (centers + noise_scale[:, None] * rng.normal(size=(count, width))).astype(
        np.float32
    )


def _cosine_similarities(left, right):
    left = left.astype(float)
    right = right.astype(float)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _vectors(spark, rows, element_type="float"):
    return with_conflicting_columns(
        create_df(
            spark, rows, f"vec_id long, embedding array<{element_type}>"
        ).repartition(3)
    )


@pytest.mark.parametrize("width", [2, 5, 64])
@pytest.mark.parametrize("threshold", [-0.2, 0.9, 0.999])
def test_dual_tree_traversal_matches_brute_force(width, threshold):
    points = _generate_clustered_vectors(width, 1400, width)
    left, right = (CoverTree.build(half, half) for half in np.split(points, 2))
    right = CoverTree.from_bytes(right.to_bytes())
    assert np.array_equal(
        left.links(right, threshold),
        _cosine_similarities(left.points, right.points) >= threshold,
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(points := _generate_clustered_vectors(1, 2000, 3), points)
    for node in np.flatnonzero(tree.stop - tree.start > 32):
        children = np.arange(tree.first_child[node], tree.first_child[node + 1])
        level_radius = 2.0 ** math.floor(math.log2(tree.radius[node] - 1e-6))
        centers = tree.points[tree.start[children[tree.radius[children] > 0]]]
        assert (
            tree.start[children[0]] == tree.start[node]
            and tree.stop[children[-1]] == tree.stop[node]
        )
        assert tree.radius[children].max() <= level_radius
        assert np.all(
            chord_distance(_cosine_similarities(centers, centers))[
                np.triu_indices(len(centers), 1)
            ]
            > level_radius
        )


def test_bounds_prune_most_comparisons_on_clustered_data():
    class CountingVectors(ScaledVectors):
        pairs = 0

        def cosines(self, rows, other, columns):
            self.pairs += len(rows) * len(columns)
            return super().cosines(rows, other, columns)

        def paired_cosines(self, rows, other, columns):
            self.pairs += len(rows)
            return super().paired_cosines(rows, other, columns)

    tree = CoverTree.build(points := _generate_clustered_vectors(2, 3000, 3), points)
    vars(tree)["directions"] = spy = CountingVectors(tree.points)
    tree.links(tree, 0.9)
    assert spy.pairs < 0.25 * len(points) ** 2


def test_neighbor_counts_components_and_pairs_across_blocks(spark_at_scale):
    distinct_points = _generate_clustered_vectors(3, 500, 8)
    points = np.concatenate([distinct_points, distinct_points[[7] * 60 + [8, 9]]])
    adjacency = _cosine_similarities(points, points) >= 0.9
    components = np.arange(len(points))
    for _ in points:
        components = np.where(adjacency, components, len(points)).min(axis=1)
    vectors_df = _vectors(spark_at_scale, list(enumerate(points.tolist())))
    expected = [
        (vec_id, adjacency[vec_id].sum() - 1, component_id, component_id == vec_id)
        for vec_id, component_id in enumerate(components)
    ]
    assert (
        sorted(collect_rows(find_similar_vectors(vectors_df, block_size=32)))
        == expected
    )
    pairs = sorted(collect_rows(find_similar_vector_pairs(vectors_df, block_size=32)))
    assert pairs == list(zip(*np.nonzero(np.triu(adjacency[:500, :500], 1))))


def test_trees_are_not_replicated_per_candidate_block(spark):
    # With uniformly distributed vectors, each of the 100+ blocks is a candidate match for nearly every other block.
    random_points = np.random.default_rng(4).normal(size=(1500, 32))
    points = np.concatenate(
        [random_points, random_points[:100] + 0.3 * random_points[100:200]]
    ).astype(np.float32)
    vectors_df = _vectors(spark, list(enumerate(points.tolist())))
    cores = spark.sparkContext.defaultParallelism
    pairs_df = find_similar_vector_pairs(vectors_df, block_size=16)
    with measured_work(spark) as metrics:
        assert sorted(collect_rows(pairs_df)) == list(
            zip(*np.nonzero(np.triu(_cosine_similarities(points, points) >= 0.9, 1)))
        )
    shuffled_trees = max(map(sum, metrics.shuffled_rows.values()))
    assert 0 < shuffled_trees < 225 * (math.sqrt(2 * cores) + 2)


@pytest.mark.parametrize("width", [3, 64])
def test_outline_pruning_has_no_false_negatives(width):
    left, right = (
        CoverTree.build(half, half)
        for half in np.split(_generate_clustered_vectors(5, 1400, width), 2)
    )
    left_outline = left.outline(0.5)
    right_outline = right.outline(0.5)
    candidate_mask = (
        left_outline.links(right_outline, 0.9)
        .repeat(np.diff(left_outline.tags)[:, 0], 0)
        .repeat(np.diff(right_outline.tags)[:, 0], 1)
    )
    assert (
        candidate_mask[left.links(right, 0.9)].all()
        and candidate_mask.mean() < 0.7
        and len(left_outline.points) < 500
    )


def test_shuffle_size_scales_linearly_for_tight_clusters(spark):
    shuffle_ratios = {}
    for num_clusters in (100, 200):
        rng = np.random.default_rng(num_clusters)
        points = rng.normal(size=(num_clusters, 64)).repeat(
            60, axis=0
        ) + 0.05 * rng.normal(size=(60 * num_clusters, 64))
        pairs_df = find_similar_vector_pairs(
            _vectors(spark, list(enumerate(points.tolist()))), block_size=1024
        )
        with measured_work(spark) as metrics:
            assert pairs_df.count() == num_clusters * math.comb(60, 2)
        shuffle_ratios[num_clusters] = metrics.shuffled_bytes / (4 * points.size)
    assert shuffle_ratios[200] < 1.15 * shuffle_ratios[100] < 4


def test_bundle_size_respects_task_limit_and_parallelism():
    assert blocks_per_bundle(blocks=100_000, entries_per_block=4096 * 64, cores=8) == 16
    assert (
        blocks_per_bundle(blocks=100_000, entries_per_block=4096 * 4096, cores=8) == 1
    )
    assert blocks_per_bundle(blocks=200, entries_per_block=4096 * 64, cores=5000) == 2
    assert blocks_per_bundle(blocks=1, entries_per_block=4096 * 64, cores=8) == 1


def test_edge_case_vectors_and_similarity_equal_to_threshold(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    matched_rows = [
        (20, [1, 0, 0, 0]),
        (21, [9, 3, 3, 1]),
        (22, [1e300, 0]),
        (23, [1e-300, 0]),
        *[(24, [2, 0])] * 2,
    ]
    unmatched_rows = [
        *enumerate(invalid_vectors * 2),
        (25, [1, 0, 0]),
        (26, [-1, 0]),
        (None, [1, 0]),
    ]
    expected = [
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 3, 22, True),
        *((i, 3, 22, False) for i in (23, 24, 24)),
    ]
    actual_df = find_similar_vectors(
        _vectors(spark, matched_rows + unmatched_rows, "double")
    )
    assert Counter(collect_rows(actual_df)) == Counter(
        expected + [(vec_id, 0, vec_id, True) for vec_id, _ in unmatched_rows]
    )


def test_empty_input(spark):
    assert not collect_rows(find_similar_vectors(_vectors(spark, [])))
