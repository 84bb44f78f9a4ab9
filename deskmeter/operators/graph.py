"""Graph algorithms as iterative joins. Intermediate results are materialized; only scalars return to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from deskmeter.functions.values import coalesce_zero
from deskmeter.operators.hot_keys import find_hot_keys
from deskmeter.operators.joins import lookup_join, salted_join
from deskmeter.operators.temporal import combine
from deskmeter.workspace import (
    materialize,
    materialize_and_count,
    materialize_and_aggregate,
)

_CHECKPOINT_INTERVAL = 5


def find_roots(links: DataFrame) -> DataFrame:
    """Return each node's `root` and its distance in `steps`, given one (node, parent) link per node.

    Pointer jumping doubles the distance covered in each iteration, so a chain of length n takes log2(n) iterations.
    Nodes that lead into a cycle get nulls; they are the ones still pending once an iteration resolves no new node.
    """
    pending_agg = count_if(~col("done"))
    paths, num_pending = materialize_and_aggregate(
        links.select(
            "node",
            col("parent").alias("root"),
            lit(1).cast("long").alias("steps"),
            lit(False).alias("done"),
        ),
        pending_agg,
    )
    num_nodes, prev_pending = num_pending, None
    while num_pending and num_pending != prev_pending:
        next_hops = paths.select(
            col("node").alias("root"), struct("root", "steps", "done").alias("onward")
        )
        extended_paths = lookup_join(
            paths.where(~col("done")), next_hops, "root", num_nodes, "left"
        ).select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("steps") + coalesce_zero("onward.steps")).alias("steps"),
            coalesce("onward.done", lit(True)).alias("done"),
        )
        prev_pending = num_pending
        paths, num_pending = materialize_and_aggregate(
            paths.where("done").unionByName(extended_paths), pending_agg
        )
    return paths.select(
        "node",
        *(when(col("done"), col(name)).alias(name) for name in ("root", "steps"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component`: the smallest node reachable over undirected (source, target) edges.

    Each iteration contracts nodes into the tree of their smallest neighbour, until no edges remain. Every two
    iterations at least halve the number of nodes that still have an edge.
    """
    labels = nodes.withColumn("component", col("node"))
    while True:
        oriented_edges = edges.where(col("source") != col("target")).select(
            greatest("source", "target").alias("source"),
            least("source", "target").alias("target"),
        )
        edges, num_edges = materialize_and_count(oriented_edges)
        if not num_edges:
            return labels
        links = edges.groupBy(col("source").alias("node")).agg(
            F.min("target").alias("parent")
        )
        roots = find_roots(links)
        labels = _replace_with_root(labels, "component", roots, num_edges)
        for endpoint in ("source", "target"):
            edges = _replace_with_root(edges, endpoint, roots, num_edges)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the PageRank `score` of each `node` over (source, target, weight) edges, starting from uniform scores.

    The scores of dangling nodes (those without outgoing edges) are redistributed evenly across all nodes.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("outgoing")
    )
    nodes, num_nodes = materialize_and_count(
        nodes.select("node").join(out_weights, "node", "left")
    )
    if not num_nodes:
        return nodes.select("node", lit(0.0).alias("score"))
    dangling_agg = coalesce_zero(F.sum(when(col("outgoing").isNull(), col("score"))))
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    for _ in range(iterations):
        scores, dangling_mass = materialize_and_aggregate(
            scores, dangling_agg, materialize
        )
        contributions = lookup_join(
            edges, scores.withColumnRenamed("node", "source"), "source", num_nodes
        ).select(
            col("target").alias("node"),
            (damping * col("score") * col("weight") / col("outgoing")).alias("score"),
        )
        scores = (
            combine(
                nodes.withColumn(
                    "score", lit((1 - damping + damping * dangling_mass) / num_nodes)
                ),
                contributions,
            )
            .groupBy("node")
            .agg(F.max("outgoing").alias("outgoing"), F.sum("score").alias("score"))
        )
    return scores.select("node", "score")


def expected_cost(transitions: DataFrame, steps: int) -> DataFrame:
    """Compute the expected `cost` over `steps` steps per `source` of a Markov chain (source, target, probability, cost).

    States with no outgoing transitions are terminal. The join is salted for hot target states, such as a common
    terminal state. `transitions` is read in every step, so it should be materialized.
    """
    # States may be structs, so hot states are identified by their hash.
    target_hash = xxhash64("target").alias("hub")
    hashed_transitions = transitions.select("*", target_hash)
    hot_targets = find_hot_keys(hashed_transitions, "hub", F.hash("source"))
    costs = transitions.select("source", lit(0.0).alias("cost")).distinct()
    for steps_left in reversed(range(steps)):
        # The costs are already partitioned by state, so a shuffle hash join needs only one shuffle per step.
        future_costs = (
            costs.toDF("target", "onward").select("*", target_hash).hint("shuffle_hash")
        )
        costs = (
            salted_join(
                hashed_transitions, future_costs, ["target"], hot_targets, "left"
            )
            .groupBy("source")
            .agg(
                F.sum(
                    col("probability") * (col("cost") + coalesce_zero("onward"))
                ).alias("cost")
            )
        )
        if steps_left % _CHECKPOINT_INTERVAL == 1:
            costs = materialize(costs)
    return costs


def _replace_with_root(
    df: DataFrame, column: str, roots: DataFrame, max_roots: int
) -> DataFrame:
    joined = lookup_join(
        df, roots.select(col("node").alias(column), "root"), column, max_roots, "left"
    )
    return joined.withColumn(column, coalesce("root", column)).drop("root")
