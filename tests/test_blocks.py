"""Links packed into blocks: ranks do not depend on the blocks, and updates shuffle only sums."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.plans import power
from linkrank.plans.analysis import alpha_sweep
from linkrank.plans.blocks import arriving_sums, next_ranks, pack_links, pack_state, restricted


def random_links(spark):
    rng = np.random.default_rng(7)
    # Ids of either sign and any size, repeated links, a hub, and pages without out-links.
    ids = np.concatenate([[-(1 << 62), -5, 0, (1 << 62) + 1], rng.integers(0, 1 << 40, 60)])
    rows = [(int(ids[a]), int(ids[b])) for a, b in zip(rng.integers(0, 50, 400), rng.integers(0, 64, 400))]
    return spark.createDataFrame(rows + rows[:20] + [(int(i), int(ids[0])) for i in ids[:40]], "src long, dst long")


def test_ranks_do_not_depend_on_the_number_of_blocks(spark):
    links = random_links(spark).persist()
    plain = {r.id: r.rank for r in power.pagerank(links, cut_every=2).ranks.collect()}
    for blocks in (1, 5):
        layout = pack_links(links, blocks)
        run = power.pagerank(links, layout=layout)
        layout.release()
        assert {r.id: r.rank for r in run.ranks.collect()} == pytest.approx(plain, rel=1e-12)


def test_degrees_of_packed_pages(spark):
    layout = pack_links(spark.createDataFrame([(1, 2), (1, 2), (2, 2), (3, 1)], "src long, dst long"), 3)
    assert sorted(tuple(r) for r in layout.nodes.collect()) == [(1, 2, 1), (2, 1, 3), (3, 1, 0)]
    layout.release()


def test_an_update_shuffles_only_sums(spark):
    layout = pack_links(random_links(spark), 4)
    state = layout.nodes.select("id", F.lit(1.0).alias("rank"), F.lit(0.1).alias("base"), F.lit(0.1).alias("w"))
    start = pack_state(layout, state)
    plan = next_ranks(layout, start.rows, start.rows)._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange" in line]
    assert len(exchanges) == 1 and "BroadcastExchange" not in plan
    start.forget()
    layout.release()


def test_several_alphas_share_each_pass_over_the_links(spark, monkeypatch):
    links, passes = random_links(spark).persist(), []

    def counted(*args):
        passes.append(args)
        return arriving_sums(*args)

    monkeypatch.setattr("linkrank.plans.blocks.arriving_sums", counted)
    _, runs = alpha_sweep(links, (0.1, 0.15, 0.5), eps=1e-4)
    assert len(passes) == runs[0.1].num_iterations
    for alpha, run in runs.items():
        alone = power.pagerank(links, alpha, eps=1e-4)
        assert {r.id: r.rank for r in run.ranks.collect()} == pytest.approx({r.id: r.rank for r in alone.ranks.collect()}, rel=1e-12)
        assert [r.error for r in run.trace.orderBy("iteration").collect()] == pytest.approx([r.error for r in alone.trace.orderBy("iteration").collect()], rel=1e-9)


def test_several_alphas_on_a_graph_without_links(spark):
    rows, runs = alpha_sweep(spark.createDataFrame([], "src long, dst long"), (0.1, 0.5))
    assert rows.count() == 0 and runs[0.5].trace.count() == 1


def test_links_are_dropped_where_they_are_stored(spark):
    links = random_links(spark).persist()
    layout = pack_links(links, 4)
    inner = restricted(layout, layout.places.rows.select("block", F.col("out_degree").alias("label")), lambda source, target: target > 0)
    linking = links.join(links.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst")
    plain = pack_links(linking, 4)
    want = {r.id: (r.out_degree, r.in_degree) for r in plain.nodes.collect()}
    assert {r.id: (r.out_degree, r.in_degree) for r in inner.nodes.collect() if r.out_degree or r.in_degree} == want
    state = layout.nodes.select("id", (1.0 + F.col("id") % 7).alias("rank"), F.lit(0.0).alias("base"), F.lit(0.5).alias("w"))
    flows = [{r.id: r.rank for r in power.iterate(x, state, 0.0, 1).ranks.collect() if r.rank} for x in (inner, plain)]
    assert flows[0] == pytest.approx(flows[1], rel=1e-12)
    for x in (layout, inner, plain):
        x.release()


def test_power_methods_share_packed_links(spark, monkeypatch):
    links = random_links(spark).persist()
    alone = {method: method(links.withColumn("graph", F.lit("one")), group="graph") for method in (power.pagerank_deferred_sinks, power.pagerank_folded_sources)}
    layout = pack_links(links, 3)
    monkeypatch.setattr("linkrank.plans.power.pack_links", None)
    for method, rows in alone.items():
        run = method(links, layout=layout)
        assert {r.id: r.rank for r in run.ranks.collect()} == pytest.approx({r.id: r.rank for r in rows.ranks.collect()}, rel=1e-12)
        assert [r.error for r in run.trace.orderBy("iteration").collect()] == pytest.approx([r.error for r in rows.trace.orderBy("iteration").collect()], rel=1e-6)
    layout.release()
