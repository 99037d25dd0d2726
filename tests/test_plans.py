"""Physical plans: no Python evaluation, pushed-down scans, and edges that never reshuffle."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkrank.plans.layout import prepare_layout, propagate
from linkrank.sources.tables import read_edges


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _depth(line: str) -> int:
    return len(line) - len(line.lstrip(" :|+-"))


def outside_cache(text: str) -> list[str]:
    """Plan lines that are not part of the stored plan of a cached relation."""
    out, skip_below = [], None
    for line in text.splitlines():
        depth = _depth(line)
        if skip_below is not None and depth > skip_below:
            continue
        skip_below = None
        out.append(line)
        if "InMemoryRelation" in line:
            skip_below = depth
    return out


def test_edge_scan_is_pruned_and_filtered(spark, data_root):
    edges = read_edges(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(edges)
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in text
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in text


def test_propagation_shuffles_only_partial_sums(spark, data_root):
    edges = read_edges(spark, os.path.join(data_root, "sf0.001"))
    layout = prepare_layout(edges)
    messages = layout.nodes.select(F.col("id").alias("src"), F.lit(1.0).alias("m"))
    sums = propagate(layout, messages)
    physical = sums._jdf.queryExecution().executedPlan()
    text = physical.toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    exchanges = [ln for ln in outside_cache(text) if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 1 and "dst" in exchanges[0]
    layout.release()


def test_plan_size_stays_flat_over_iterations(spark):
    from linkrank.plans import power

    edges = spark.createDataFrame([(0, 1), (1, 2), (2, 0), (2, 3), (3, 3)], "src long, dst long")
    sizes = []
    for steps in (3, 40):
        run = power.pagerank(edges, eps=0.0, max_iter=steps)
        assert run.num_iterations == steps
        sizes.append(len(run.ranks._jdf.queryExecution().optimizedPlan().toString()))
    assert sizes[1] <= sizes[0] * 1.2


def test_an_iteration_shuffles_only_partial_sums_and_keeps_size_estimates(spark, tmp_path):
    from linkrank.plans import power
    from linkrank.plans.iteration import StoredState, updated

    links = spark.range(3000).selectExpr("id AS src", "(id * 7 + 1) % 1000 AS dst")
    layout = prepare_layout(links)
    state = layout.nodes.selectExpr("id", "1D AS rank", "0.15D AS base", "IF(out_degree > 0, 0.85D / out_degree, NULL) AS w")
    stored = StoredState(state, str(tmp_path / "state"), layout.partitions, [])
    text = plan_text(updated(layout, stored.bucketed, F.lit(False)))
    exchanges = [ln for ln in outside_cache(text) if "Exchange hashpartitioning" in ln]
    assert len(exchanges) == 1 and "dst" in exchanges[0]
    stored.forget(delete=True)
    layout.release()
    sizes = [power.pagerank(links, eps=0.0, max_iter=n).ranks._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() for n in (2, 60)]
    assert sizes[1] < 2 * sizes[0]
