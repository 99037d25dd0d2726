"""Graph-structure operators on an edge table ``edges(src, dst)``.

Edges are rows: parallel edges and self-links count. Every aggregate here is keyed by node id and
runs as a partial (map-side) plus final hash aggregate, so a hub that is the target of a large share
of all links costs one partial row per map task, not a hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _group_cols(group: str | None) -> list[str]:
    return [group] if group else []


def node_degrees(edges: DataFrame, group: str | None = None) -> DataFrame:
    """One row per node: ``(id, out_degree, in_degree)``, from a single aggregation.

    The union of both endpoints is aggregated once; a self-link adds one to each degree.
    """
    g = _group_cols(group)
    ends = edges.select(*g, F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(*g, F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    return ends.groupBy(*g, "id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                       F.sum("i").cast("bigint").alias("in_degree"))


def node_set(edges: DataFrame, side: str = "both") -> DataFrame:
    """Distinct nodes with the side they appear on: ``(id, has_out, has_in)``.

    ``side`` may be ``"both"`` (all nodes), ``"src"`` or ``"dst"`` to keep one side only.
    """
    nodes = node_degrees(edges).select(
        "id", (F.col("out_degree") > 0).alias("has_out"), (F.col("in_degree") > 0).alias("has_in"))
    if side == "src":
        return nodes.where("has_out")
    if side == "dst":
        return nodes.where("has_in")
    if side != "both":
        raise ValueError("side must be 'both', 'src' or 'dst'")
    return nodes


def out_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows leaving each node that has out-links: ``(id, out_degree)``."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))


def in_degrees(edges: DataFrame) -> DataFrame:
    """Edge rows entering each node that has in-links: ``(id, in_degree)``."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("in_degree"))


def graph_size(edges: DataFrame) -> DataFrame:
    """One row ``(num_nodes, num_edges)``; an empty graph gives 0 and 0.

    Both counts come from the node aggregation: every edge adds one to the out-degree of its source.
    """
    return node_degrees(edges).agg(
        F.count(F.lit(1)).alias("num_nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("num_edges"))


def sink_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that are linked to but link nowhere: ``(id)``."""
    return node_degrees(edges).where("out_degree = 0").select("id")


def source_nodes(edges: DataFrame) -> DataFrame:
    """Nodes that link out but receive no links: ``(id)``."""
    return node_degrees(edges).where("in_degree = 0").select("id")


def cap_graph(edges: DataFrame, cap: int) -> DataFrame:
    """Keep edges with both ends below ``cap`` (pushed down to the scan as two range filters)."""
    return edges.where((F.col("src") < cap) & (F.col("dst") < cap))


def drop_isolated(edges: DataFrame, num_nodes: int) -> DataFrame:
    """Of the declared ids ``0 .. num_nodes-1``, those that take part in at least one link."""
    ends = edges.select(F.col("src").alias("id")).unionByName(edges.select(F.col("dst").alias("id")))
    return ends.where(F.col("id").between(0, num_nodes - 1)).distinct()


def to_adjacency(edges: DataFrame) -> DataFrame:
    """One row per source, ``(src, dsts)``: every target once per edge row, sorted ascending.

    This is an export format only. A hub's array holds all its out-links, so the ranking
    algorithms never build it; they work on edge rows.
    """
    return edges.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("dsts"))


def to_edges(adjacency: DataFrame) -> DataFrame:
    """Flatten ``(src, dsts)`` rows into one ``(src, dst)`` row per array entry."""
    return adjacency.select("src", F.explode("dsts").alias("dst"))


def restrict_edges(edges: DataFrame, nodes: DataFrame, on: str = "src") -> DataFrame:
    """Keep edges whose ``on`` end is in ``nodes(id)``; repeated ids in ``nodes`` do not repeat edges."""
    return edges.join(nodes.select(F.col("id").alias(on)), on, "left_semi")


def graph_profile(links: DataFrame) -> DataFrame:
    """One-row structural profile of a link table (null-ended rows are counted, not used).

    Columns: nodes, edges, null_rows, sinks, sources, self_loops, repeated_edges,
    max_out_degree, max_in_degree.
    """
    usable = F.col("src").isNotNull() & F.col("dst").isNotNull()
    row_stats = links.agg(
        F.count(F.when(~usable, 1)).alias("null_rows"),
        F.count(F.when(usable & (F.col("src") == F.col("dst")), 1)).alias("self_loops"))
    edges = links.where(usable).select("src", "dst")
    pair_stats = edges.groupBy("src", "dst").count().agg(
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("bigint").alias("repeated_edges"))
    node_stats = node_degrees(edges).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.coalesce(F.sum("out_degree"), F.lit(0)).cast("bigint").alias("edges"),
        F.count(F.when(F.col("out_degree") == 0, 1)).alias("sinks"),
        F.count(F.when(F.col("in_degree") == 0, 1)).alias("sources"),
        F.coalesce(F.max("out_degree"), F.lit(0)).cast("bigint").alias("max_out_degree"),
        F.coalesce(F.max("in_degree"), F.lit(0)).cast("bigint").alias("max_in_degree"))
    # Three one-row aggregates stacked and folded into one row: each column is set by one input.
    stacked = node_stats.unionByName(row_stats, allowMissingColumns=True).unionByName(
        pair_stats, allowMissingColumns=True)
    return stacked.agg(
        F.max("nodes").cast("bigint").alias("nodes"), F.max("edges").alias("edges"),
        F.max("null_rows").cast("bigint").alias("null_rows"), F.max("sinks").cast("bigint").alias("sinks"),
        F.max("sources").cast("bigint").alias("sources"),
        F.max("self_loops").cast("bigint").alias("self_loops"),
        F.max("repeated_edges").alias("repeated_edges"),
        F.max("max_out_degree").alias("max_out_degree"), F.max("max_in_degree").alias("max_in_degree"))


def degree_distribution(edges: DataFrame) -> DataFrame:
    """How many nodes have each out-degree and in-degree: ``(direction, degree, nodes)``.

    Degree 0 rows count sinks (``out``) and source nodes (``in``).
    """
    deg = node_degrees(edges)
    both = deg.select(F.lit("out").alias("direction"), F.col("out_degree").alias("degree")).unionByName(
        deg.select(F.lit("in").alias("direction"), F.col("in_degree").alias("degree")))
    return both.groupBy("direction", "degree").agg(F.count(F.lit(1)).alias("nodes"))
