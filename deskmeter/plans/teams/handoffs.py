"""Graph analysis of ticket handoffs between agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
)

from deskmeter.operators.graph import connected_components, page_rank
from deskmeter.operators.joins import skew_join
from deskmeter.plans.events import get_field_transitions, get_field_writes
from deskmeter.sources.helpdesk import Helpdesk, Source, open_helpdesk
from deskmeter.sources.schemas import HISTORY
from deskmeter.workspace import materialize_as_table


def handoff_teams(
    spark: SparkSession, source: Source, min_tickets: int = 5
) -> DataFrame:
    """Infer teams as connected components of the undirected handoff graph, using edges with at least `min_tickets`."""
    helpdesk = open_helpdesk(spark, source)
    undirected_handoffs = _get_handoff_edges(helpdesk).withColumns(
        {"source": least("source", "target"), "target": greatest("source", "target")}
    )
    edges = materialize_as_table(
        _build_weighted_edges(undirected_handoffs).where(col("weight") >= min_tickets)
    )
    members = materialize_as_table(
        connected_components(_get_assignee_nodes(helpdesk), edges)
    )
    team_sizes = members.groupBy("component").agg(count("*").alias("team_size"))
    endpoints = edges.select(explode(array("source", "target")).alias("node"))
    partner_counts = endpoints.groupBy("node").agg(count("*").alias("partner_count"))
    return (
        skew_join(members, team_sizes, "component")
        .join(partner_counts, "node", "left")
        .select(
            col("node").alias("assignee"),
            col("component").alias("team_id"),
            "team_size",
            "partner_count",
        )
        .fillna(0, "partner_count")
    )


def handoff_rank(
    spark: SparkSession, source: Source, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score agents by incoming work, using PageRank over the handoff graph weighted by distinct ticket count."""
    helpdesk = open_helpdesk(spark, source)
    edges = materialize_as_table(_build_weighted_edges(_get_handoff_edges(helpdesk)))
    ranked = page_rank(_get_assignee_nodes(helpdesk), edges, iterations, damping)
    for endpoint_col, weight_col in (("target", "weight_in"), ("source", "weight_out")):
        weights = edges.groupBy(col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(weight_col)
        )
        ranked = ranked.join(weights, "node", "left").fillna(0, weight_col)
    return ranked.withColumnRenamed("node", "assignee")


def _get_assignee_nodes(helpdesk: Helpdesk) -> DataFrame:
    return (
        get_field_writes(helpdesk[HISTORY], "assignee_id")
        .select(col("assignee_id").alias("node"))
        .dropna()
        .distinct()
    )


def _get_handoff_edges(helpdesk: Helpdesk) -> DataFrame:
    reassignments = (
        get_field_transitions(helpdesk, "assignee_id")
        .rows()
        .where(col("came_from").isNotNull())
    )
    return reassignments.select(
        "ticket_id",
        col("came_from").alias("source"),
        col("assignee_id").alias("target"),
    )


def _build_weighted_edges(handoffs: DataFrame) -> DataFrame:
    return handoffs.groupBy("source", "target").agg(
        count_distinct("ticket_id").alias("weight")
    )
