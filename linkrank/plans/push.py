"""PageRank kept current by pushing only what has changed through the graph.

Without the factor ``alpha / N`` the rank of a node is ``x(v) = 1 + (1 - alpha) * sum over u->v of x(u) / deg(u)``.
An estimate of ``x`` is stored with its residual, the amount by which each node misses that equation. New links
change the residual of a few nodes only. Pushing adds a node's residual to its estimate and passes the damped rest on,
until no residual exceeds ``tolerance``. The error of every node is then at most that share of its rank, because each
node's own term is 1. A growing node count changes nothing but the factor.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.operators.graph import out_degrees
from linkrank.plans.iteration import StoredState
from linkrank.plans.layout import prepare_layout, propagate
from linkrank.session import checkpoint_dir

STATE_SCHEMA = "id long, x double, residual double"


def with_new_links(state: DataFrame, old: DataFrame, new: DataFrame, alpha: float) -> DataFrame:
    """``state(id, x, residual)`` of the links ``old``, after the links ``new`` have joined them.

    Only pages that gained links pass on other shares than before, so only their links are read.
    """
    gained = new.select("src").distinct()
    before = old.join(gained, "src", "left_semi").select("src", "dst")
    after = before.unionByName(new.select("src", "dst"))
    known = state.select(F.col("id").alias("src"), "x")

    def flow(links: DataFrame, sign: float) -> DataFrame:
        share = out_degrees(links).select(F.col("id").alias("src"), (F.lit(sign * (1 - alpha)) / F.col("out_degree")).alias("w"))
        sent = known.join(share, "src").select("src", (F.col("x") * F.col("w")).alias("m"))
        return links.join(sent, "src").select(F.col("dst").alias("id"), F.lit(0.0).alias("x"), F.col("m").alias("residual"), F.lit(0).alias("known"))

    ends = new.select(F.col("src").alias("id")).unionByName(new.select(F.col("dst").alias("id")))
    rows = state.withColumn("known", F.lit(1)).unionByName(flow(before, -1.0)).unionByName(flow(after, 1.0)).unionByName(
        ends.select("id", F.lit(0.0).alias("x"), F.lit(0.0).alias("residual"), F.lit(0).alias("known")))
    merged = rows.groupBy("id").agg(F.sum("x").alias("x"), F.sum("residual").alias("residual"), F.max("known").alias("known"))
    # A node seen for the first time misses its own term.
    return merged.select("id", "x", (F.col("residual") + 1 - F.col("known")).alias("residual"))


def settled(state: DataFrame, links: DataFrame, alpha: float, tolerance: float) -> DataFrame:
    """``state(id, x, residual)`` pushed along ``links`` until no residual exceeds ``tolerance``."""
    layout = prepare_layout(links)
    folder = os.path.join(checkpoint_dir(state.sparkSession), f"push-{uuid.uuid4().hex}")
    now = layout.nodes.select("id", F.when(F.col("out_degree") > 0, (1 - alpha) / F.col("out_degree")).alias("w")).join(state, "id")
    stored, largest, step = None, None, 0
    while largest is None or largest > tolerance:
        active = F.abs("residual") > tolerance
        if stored is not None:
            inflow = propagate(layout, now.where(active & F.col("w").isNotNull()).select(F.col("id").alias("src"), (F.col("residual") * F.col("w")).alias("m")))
            now = now.join(inflow, "id", "left").select(
                "id", "w", F.when(active, F.col("x") + F.col("residual")).otherwise(F.col("x")).alias("x"),
                (F.when(active, 0.0).otherwise(F.col("residual")) + F.coalesce("inflow", F.lit(0.0))).alias("residual"))
        seen = Observation(f"push-{step}")
        next_ = StoredState(now.observe(seen, F.max(F.abs("residual")).alias("largest")), os.path.join(folder, f"step={step:06d}"), layout.partitions, [])
        largest, step = seen.get["largest"] or 0.0, step + 1
        if stored is not None:
            stored.forget(delete=True)
        stored, now = next_, next_.bucketed
    stored.forget(delete=False)
    layout.release()
    return stored.rows.select("id", "x", "residual")


def ranks_of(state: DataFrame, alpha: float) -> DataFrame:
    """``(id, rank)`` from a pushed state; all nodes together have ``alpha`` of rank to start with."""
    return state.select("id", (F.col("x") * alpha / max(1, state.count())).alias("rank"))
