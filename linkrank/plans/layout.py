"""Partitioned edge layout shared by every iteration of a ranking loop.

The edges are hash-partitioned by source once and persisted. The rank state is kept hash-partitioned
by node id with the same partition count, so the per-iteration join of edges with ranks needs no
shuffle of the edges: only the partial sums per destination move. A source whose out-degree exceeds
``E / P`` (edge rows over partitions) would make one partition carry its whole out-list, so such
*hot* sources are split off: their edges are spread by (src, dst) and meet their ranks through a
broadcast of the hot sources' rows. There are at most ``P`` hot sources by construction, which bounds
that broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import node_degrees
from linkrank.session import shuffle_partitions

# A source is never treated as hot below this many out-links, whatever the partition count.
MIN_HOT_DEGREE = 10_000


def key_cols(group: str | None) -> list[str]:
    """Group columns that prefix every node key (empty for a single graph)."""
    return [group] if group else []


@dataclass
class EdgeLayout:
    """Persisted, partitioned edges of one or many graphs (``group`` names the graph column)."""

    group: str | None
    partitions: int
    nodes: DataFrame            # (group?, id, out_degree, in_degree), partitioned by (group?, id)
    normal_edges: DataFrame     # (group?, src, dst), partitioned by (group?, src)
    hot_edges: DataFrame | None  # (group?, src, dst), spread by (group?, src, dst)
    hot_sources: DataFrame | None  # (group?, src); at most `partitions` rows
    num_edges: int
    _persisted: list = field(default_factory=list)

    @property
    def keys(self) -> list[str]:
        return key_cols(self.group)

    def release(self) -> None:
        """Drop the cached edges and nodes."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()


def prepare_layout(edges: DataFrame, group: str | None = None, partitions: int | None = None,
                   hot_degree: int | None = None) -> EdgeLayout:
    """Partition and persist ``edges(group?, src, dst)`` for repeated rank propagation."""
    spark = edges.sparkSession
    parts = partitions or shuffle_partitions(spark)
    keys = key_cols(group)
    nodes = node_degrees(edges, group).repartition(parts, *keys, "id").persist()
    num_edges = nodes.agg(F.sum("out_degree")).first()[0] or 0
    threshold = hot_degree or max(MIN_HOT_DEGREE, math.ceil(num_edges / parts))
    hot = nodes.where(F.col("out_degree") > threshold).select(*keys, F.col("id").alias("src"))
    num_hot = hot.count()
    if num_hot > max(parts, num_edges // threshold + 1):
        raise AssertionError("hot-source list exceeds its bound")
    edge_cols = [*keys, "src", "dst"]
    persisted = [nodes]
    if num_hot:
        hot = hot.persist()
        normal = edges.select(*edge_cols).join(F.broadcast(hot), [*keys, "src"], "left_anti")
        hot_edges = (edges.select(*edge_cols).join(F.broadcast(hot), [*keys, "src"], "left_semi")
                     .repartition(parts, *keys, "src", "dst").persist())
        persisted += [hot, hot_edges]
    else:
        normal, hot, hot_edges = edges.select(*edge_cols), None, None
    # Sorted once here, so that no iteration sorts the edges for its join.
    normal = normal.repartition(parts, *keys, "src").sortWithinPartitions(*keys, "src").persist()
    persisted.append(normal)
    return EdgeLayout(group, parts, nodes, normal, hot_edges, hot, num_edges, persisted)


def propagate(layout: EdgeLayout, messages: DataFrame) -> DataFrame:
    """Send ``messages(group?, src, m)`` along every edge and sum per target: ``(group?, id, inflow)``.

    ``messages`` must be partitioned like ``layout.nodes`` for the shuffle-free edge join. The sum
    is a partial plus final aggregate, so a target with a large in-degree costs one partial row per
    task.
    """
    keys = layout.keys
    sent = layout.normal_edges.join(messages, [*keys, "src"]).select(*keys, "dst", "m")
    if layout.hot_sources is not None:
        hot_msgs = messages.join(F.broadcast(layout.hot_sources), [*keys, "src"], "left_semi")
        sent = sent.unionByName(
            layout.hot_edges.join(F.broadcast(hot_msgs), [*keys, "src"]).select(*keys, "dst", "m"))
    return sent.groupBy(*keys, F.col("dst").alias("id")).agg(F.sum("m").alias("inflow"))
