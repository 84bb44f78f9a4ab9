"""Near-duplicate detection using a chosen-path similarity join on word shingle sets.

1. A single scan computes each document's MinHash signature. Documents with identical sets share one representative.
2. Chosen-path trees partition the signatures into leaves. Small leaves are compared pairwise by signature, and their
   potentially similar members form a candidate neighbourhood. A dense leaf becomes a neighbourhood without filtering.
3. Only documents that belong to a neighbourhood are re-read, and candidate edges are verified on the full shingle sets.

Document pairs are never materialized as rows. Each task compares a bounded block and returns a spanning star per
connected component.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from xxhash import xxh3_128_hexdigest

from deskmeter.llm.batches import Batches, binary_to_matrix, map_groups, map_values
from deskmeter.llm.bloom import hash_key, split_by_bloom_filter
from deskmeter.llm.chosen_path import assign_leaves
from deskmeter.llm.classes import (
    build_duplicate_edges,
    min_id_per_component,
    find_connected_components,
    add_component_ids,
)
from deskmeter.llm.confirming import verify_candidate_links
from deskmeter.llm.corpus import text_bytes
from deskmeter.llm.shingles import (
    NUM_MINHASHES,
    hash_shingles,
    compute_minhash_signature,
)
from deskmeter.operators.joins import broadcast_if_small, lookup_join
from deskmeter.operators.ranking import first_per_key
from deskmeter.workspace import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
    materialize_as_table,
    temporary_tables,
)

# Allow signature similarity this many standard deviations below the threshold. Misses 1 in 10,000 pairs at the threshold.
_SIGNATURE_TOLERANCE = 4

_SKETCH_TYPE = "struct<n_shingles: long, fingerprint: string, signature: binary, low_bytes: binary>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `threshold`.
    `recall` is the minimum probability of finding a pair exactly at the threshold; see `chosen_path.compute_tree_count`.
    Splitting stops at nodes of `leaf_size`, and full sets are compared in blocks of about `block_size` documents.
    """

    shingle_words: int = 5
    threshold: float = 0.75
    recall: float = 0.95
    leaf_size: int = 64
    block_size: int = 256

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return one row per document: doc_id, n_shingles, component_id, kept and n_rows.

    component_id is the smallest doc_id in the connected component, and that document is kept. Text that is null or has
    no words never matches; long text is compared in full. The `n_rows` rows sharing a doc_id count as one document,
    which can match on any of its texts and reports their maximum n_shingles. A row with a null doc_id never matches,
    has a null component_id and is kept. Empty input yields empty output.
    """
    sketch = map_values(
        docs.sparkSession,
        text_bytes(),
        partial(_compute_sketch, width=similarity.shingle_words),
        _SKETCH_TYPE,
    )
    sketches = materialize_as_table(
        docs.select(col("doc_id").cast("long"), sketch.alias("sketch")).select(
            "doc_id", "sketch.*"
        )
    )
    valid_sketches = sketches.where(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    unique_sketches, unique_count = materialize_and_count(
        valid_sketches.groupBy(
            "fingerprint", "n_shingles", "signature", "low_bytes"
        ).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    leaves = assign_leaves(
        unique_sketches,
        unique_count,
        similarity.threshold,
        similarity.recall,
        similarity.leaf_size,
    )
    members, member_count = _drop_subset_neighbourhoods(
        _build_neighbourhoods(leaves, unique_sketches, similarity)
    )
    shingle_sets = _compute_shingle_sets(docs, members, member_count, similarity)
    verified_edges = verify_candidate_links(
        members, member_count, shingle_sets, similarity.threshold, similarity.block_size
    )
    edges = build_duplicate_edges(
        valid_sketches, unique_sketches, "doc_id", unique_count
    ).union(verified_edges)

    grouped_by_id = sketches.where(col("doc_id").isNotNull()).groupBy("doc_id")
    null_id_docs = sketches.where(col("doc_id").isNull()).select(
        "doc_id", "n_shingles", lit(1)
    )
    doc_stats = grouped_by_id.agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
    ).union(null_id_docs)
    return add_component_ids(doc_stats, "doc_id", edges).select(
        "doc_id", "n_shingles", "component_id", "kept", "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document kept by `find_near_duplicates`. Only candidates for removal are shuffled."""
    with temporary_tables():
        duplicates = find_near_duplicates(docs, similarity).where(
            ~col("kept") | (col("n_rows") > 1)
        )
        duplicate_ids, count = materialize_and_aggregate(
            duplicates.select("doc_id", "kept"), F.count("*"), materialize
        )
    passthrough_docs, candidates = _split_by_id(
        docs.where(col("doc_id").isNotNull()), duplicate_ids, count
    )
    candidates = candidates.select("doc_id", struct("*").alias("document"))
    retained = candidates.join(
        broadcast_if_small(duplicate_ids.where(~col("kept")), count),
        "doc_id",
        "left_anti",
    )
    deduplicated = first_per_key(retained, ["doc_id"], ["document.text"])
    return passthrough_docs.union(docs.where(col("doc_id").isNull())).union(
        deduplicated.select("document.*")
    )


def _split_by_id(
    docs: DataFrame, lookup_ids: DataFrame, id_count: int
) -> tuple[DataFrame, DataFrame]:
    doc_id = col("doc_id").cast("long")
    return split_by_bloom_filter(
        docs, doc_id, lookup_ids.select(hash_key(doc_id)), id_count
    )


def _compute_sketch(text: bytes, width: int) -> tuple[int, str, bytes, bytes]:
    shingles = hash_shingles(text, width)
    signature = compute_minhash_signature(shingles)
    return (
        len(shingles),
        xxh3_128_hexdigest(shingles),
        signature.tobytes(),
        signature.astype(np.uint8).tobytes(),
    )


def _build_neighbourhoods(
    leaves: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (anchor, doc_id, n_shingles) membership rows, with the number of `leaves` that produced each one.

    Keying a neighbourhood by its smallest doc_id merges the results of multiple trees.
    """
    is_small_leaf = col("size") <= similarity.leaf_size
    small_leaf_members = leaves.where(is_small_leaf).select("leaf", "doc_id")
    filtered_members = map_groups(
        small_leaf_members.join(
            sketches.select("doc_id", "n_shingles", "low_bytes"), "doc_id"
        ),
        "leaf",
        partial(_filter_candidates, threshold=similarity.threshold),
        "anchor long, doc_id long, n_shingles long",
    )
    dense_leaf_members = leaves.where(~is_small_leaf).select(
        col("first_id").alias("anchor"), "doc_id"
    )
    members = filtered_members.unionByName(
        dense_leaf_members.join(sketches.select("doc_id", "n_shingles"), "doc_id")
    )
    return members.groupBy(*members.columns).agg(F.count("*").alias("leaves"))


def _filter_candidates(
    leaves: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Batches:
    """Compare each leaf's members pairwise by set size and signature, and keep those with a candidate match."""
    ids = leaves["doc_id"].to_numpy()
    sizes = leaves["n_shingles"].to_numpy()
    signatures = binary_to_matrix(leaves["low_bytes"], np.uint8)
    expected_matches = NUM_MINHASHES * threshold
    min_matches = expected_matches - _SIGNATURE_TOLERANCE * math.sqrt(
        expected_matches * (1 - threshold)
    )
    leaf_ends = np.repeat(bounds[1:], np.diff(bounds))
    left = np.arange(len(ids))
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for offset in range(1, np.diff(bounds).max()):
        left = left[left + offset < leaf_ends[left]]
        pairs = np.stack([left, left + offset])
        pairs = pairs[
            :, sizes[pairs].min(axis=0) + 1 > threshold * sizes[pairs].max(axis=0)
        ]
        candidate_pairs.append(
            pairs[
                :,
                np.count_nonzero(signatures[pairs[0]] == signatures[pairs[1]], axis=1)
                >= min_matches,
            ]
        )
    components = find_connected_components(
        len(ids), *np.concatenate(candidate_pairs, axis=1)
    )
    has_match = np.bincount(components)[components] > 1
    yield pa.record_batch(
        {
            "anchor": min_id_per_component(ids, components),
            "doc_id": ids,
            "n_shingles": sizes,
        }
    ).filter(has_match)


def _drop_subset_neighbourhoods(members: DataFrame) -> tuple[DataFrame, int]:
    """Drop redundant neighbourhoods and return the remaining membership rows with their count.

    A document's `home` is its largest neighbourhood. A neighbourhood is redundant if all its members share the same
    other `home`. Each row gains its neighbourhood's `documents` and `shingles` counts and most central member, `pivot`.
    """
    members, member_count = materialize_and_count(members)
    with_sizes = lookup_join(
        members, members.groupBy("anchor").count(), "anchor", member_count
    )
    largest_per_doc = with_sizes.groupBy("doc_id").agg(
        F.max(struct("count", "anchor"))["anchor"].alias("home")
    )
    retained_neighbourhoods = (
        members.join(largest_per_doc, "doc_id")
        .groupBy("anchor")
        .agg(
            ((F.min("home") != F.max("home")) | (F.min("home") == col("anchor"))).alias(
                "is_needed"
            ),
            F.count("*").alias("documents"),
            F.sum("n_shingles").alias("shingles"),
            F.max(struct("leaves", "doc_id"))["doc_id"].alias("pivot"),
        )
        .where("is_needed")
        .drop("is_needed")
    )
    return materialize_and_count(
        lookup_join(members, retained_neighbourhoods, "anchor", member_count)
    )


def _compute_shingle_sets(
    docs: DataFrame, members: DataFrame, member_count: int, similarity: SimilarityConfig
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    _, candidates = _split_by_id(texts, members, member_count)
    texts = candidates.join(members.select("doc_id").distinct(), "doc_id").distinct()
    width = similarity.shingle_words
    shingles = map_values(
        docs.sparkSession,
        col("text"),
        lambda text: hash_shingles(text, width).tobytes(),
        "binary",
    )
    return materialize_as_table(texts.select("doc_id", shingles.alias("hashes")))
