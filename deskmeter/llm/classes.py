"""Connected components of linked rows. Each task reduces its edges to star graphs, which Spark then merges."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskmeter.operators.graph import connected_components
from deskmeter.operators.joins import lookup_join


def find_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 .. num_nodes - 1 with the smallest node in their component, given edges (left[i], right[i])."""
    labels = np.arange(num_nodes)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_labels := labels[labels], labels):
            labels = next_labels
        unmerged = labels[left] != labels[right]
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
    return labels


def min_id_per_component(ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the minimum ID in each node's component, given `labels` from `find_connected_components`."""
    min_ids = ids.copy()
    np.minimum.at(min_ids, labels, ids)
    return min_ids[labels]


def build_duplicate_edges(
    df: DataFrame, distinct_df: DataFrame, key: str, max_rows: int
) -> DataFrame:
    """Return (source, target) edges from each duplicated row's `key` to the `distinct_df` row with its `fingerprint`."""
    targets_df = distinct_df.where(col("copies") > 1).select(
        "fingerprint", col(key).alias("target")
    )
    sources_df = df.select("fingerprint", col(key).alias("source"))
    return lookup_join(sources_df, targets_df, "fingerprint", max_rows).select(
        "source", "target"
    )


def add_component_ids(df: DataFrame, key: str, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `key` reachable via (source, target) edges, and flag rows with that key as `kept`."""
    labelled_df = connected_components(df.withColumn("node", col(key)), edges_df)
    is_representative = col("component").eqNullSafe(col(key))
    return labelled_df.select(
        *df.columns,
        col("component").alias("component_id"),
        is_representative.alias("kept"),
    )
