"""Power iteration and its variants on small hand-built graphs, checked against exact values.

Graph ``tiny`` has a parallel edge (0->2), a self-loop (6), a sink (3), a source page (5); id 4 is
declared but unlinked. Expected values come from the update formula worked out by hand and with
NumPy.
"""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.plans import power
from linkrank.plans.analysis import approximate_pagerank, rank_mass

TINY = [(0, 1), (0, 2), (0, 2), (1, 2), (1, 3), (2, 0), (5, 0), (5, 6), (6, 6), (6, 2)]


def edges(spark, rows=TINY):
    return spark.createDataFrame(rows, "src long, dst long")


def as_dict(df):
    return {r["id"]: r["rank"] for r in df.collect()}


def dense_power(rows, alpha=0.15, eps=1e-6, max_iter=None):
    ids = sorted({u for e in rows for u in e})
    idx = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    src = np.array([idx[s] for s, _ in rows])
    dst = np.array([idx[d] for _, d in rows])
    deg = np.bincount(src, minlength=n)
    r = np.full(n, 1.0 / n)
    k = 0
    while True:
        new = alpha / n + (1 - alpha) * np.bincount(dst, weights=r[src] / deg[src], minlength=n)
        err = np.abs(new - r).max()
        r, k = new, k + 1
        if err < eps or (max_iter and k >= max_iter):
            return dict(zip(ids, r)), k


def test_step_from_uniform(spark):
    got = as_dict(power.pagerank_step(edges(spark)))
    want = {0: 0.2375, 1: 0.0722222222, 2: 0.2611111111, 3: 0.0958333333, 5: 0.025, 6: 0.1666666667}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_pagerank_matches_fixture_and_keeps_the_sink_leak(spark):
    run = power.pagerank(edges(spark))
    got = as_dict(run.ranks)
    want = {0: 0.2122447179, 1: 0.0851362565, 2: 0.2077870811, 3: 0.0611830464, 5: 0.025, 6: 0.0619565217}
    assert run.num_iterations == 43
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)
    assert sum(got.values()) == pytest.approx(0.6533076236, abs=1e-9)
    first = run.trace.orderBy("iteration").first()
    assert first["iteration"] == 0 and first["error"] == pytest.approx(0.1416666667, abs=1e-9)
    assert min(got.values()) >= 0.15 / 6 - 1e-15


@pytest.mark.parametrize("alpha,iters,rank0", [(0.10, 56, 0.1882233494), (0.50, 14, 0.2136757670)])
def test_pagerank_other_alphas(spark, alpha, iters, rank0):
    run = power.pagerank(edges(spark), alpha=alpha)
    assert run.num_iterations == iters
    assert as_dict(run.ranks)[0] == pytest.approx(rank0, abs=1e-9)


def test_variants_share_the_fixed_point_not_the_iterates(spark):
    deferred = power.pagerank_deferred_sinks(edges(spark))
    folded = power.pagerank_folded_sources(edges(spark))
    assert deferred.num_iterations == 43 and folded.num_iterations == 39
    d, f = as_dict(deferred.ranks), as_dict(folded.ranks)
    assert d[3] == pytest.approx(0.0611829090, abs=1e-9)
    assert f[0] == pytest.approx(0.2122444639, abs=1e-9)
    assert f[5] == pytest.approx(0.025, abs=1e-12)
    exact = {0: 0.2122415028, 1: 0.0851350925, 2: 0.2077841210, 3: 0.0611824143, 5: 0.025, 6: 0.0619565217}
    for ranks in (d, f):
        for k, v in exact.items():
            assert ranks[k] == pytest.approx(v, abs=1e-5)


def test_folded_base(spark):
    got = {r["id"]: r["base"] for r in power.folded_base(edges(spark)).collect()}
    assert got == pytest.approx({0: 0.035625, 1: 0.025, 2: 0.025, 3: 0.025, 6: 0.035625}, abs=1e-12)


def test_single_pass_with_declared_count(spark):
    got = as_dict(power.pagerank_single_pass(edges(spark), 7))
    want = {0: 0.2035714286, 1: 0.0619047619, 2: 0.2238095238, 3: 0.0607142857, 5: 0.0214285714, 6: 0.1428571429}
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_grouped_graphs_converge_independently(spark):
    rows = [("a", s, d) for s, d in TINY] + [("b", 0, 1), ("b", 1, 2), ("b", 2, 0)]
    df = spark.createDataFrame(rows, "g string, src long, dst long")
    run = power.pagerank(df, group="g")
    assert run.iterations == {"a": 43, "b": 1}
    a = {r["id"]: r["rank"] for r in run.ranks.where("g = 'a'").collect()}
    b = {r["id"]: r["rank"] for r in run.ranks.where("g = 'b'").collect()}
    assert a[0] == pytest.approx(0.2122447179, abs=1e-9)
    assert b == pytest.approx({0: 1 / 3, 1: 1 / 3, 2: 1 / 3}, abs=1e-12)


def test_edge_cases(spark):
    empty = spark.createDataFrame([], "src long, dst long")
    assert power.pagerank(empty).ranks.count() == 0
    assert power.initial_ranks(empty).count() == 0
    single = as_dict(power.pagerank(edges(spark, [(0, 1)])).ranks)
    assert single == pytest.approx({0: 0.075, 1: 0.13875}, abs=1e-12)
    for variant in (power.pagerank_deferred_sinks, power.pagerank_folded_sources):
        assert as_dict(variant(edges(spark, [(0, 1)])).ranks) == pytest.approx({0: 0.075, 1: 0.13875}, abs=1e-12)
    assert as_dict(power.pagerank(edges(spark, [(0, 0)])).ranks) == pytest.approx({0: 1.0})
    everyone = as_dict(power.pagerank(edges(spark), alpha=1.0).ranks)
    assert all(v == pytest.approx(1 / 6) for v in everyone.values())


def test_parameters_are_checked(spark):
    with pytest.raises(ValueError):
        power.pagerank(edges(spark), alpha=1.5)
    with pytest.raises(ValueError):
        power.pagerank(edges(spark), alpha=0.0)
    with pytest.raises(ValueError):
        power.pagerank(edges(spark), max_iter=0)
    run = power.pagerank(edges(spark), alpha=0.0, eps=0.0, max_iter=3)
    assert run.num_iterations == 3


def test_random_graph_matches_dense_solve(spark):
    rng = np.random.default_rng(7)
    rows = [(int(a), int(b)) for a, b in rng.integers(0, 60, size=(400, 2))]
    rows += [(1000, 1001), (1001, 1002)]
    got = as_dict(power.pagerank(edges(spark, rows)).ranks)
    want, iters = dense_power(rows)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_resume_after_stop_gives_the_same_ranks(spark, tmp_path):
    path = str(tmp_path / "state")
    partial = power.pagerank(edges(spark), max_iter=10, state_path=path)
    assert partial.num_iterations == 10
    resumed = power.pagerank(edges(spark), state_path=path)
    assert resumed.num_iterations == 43
    assert resumed.trace.count() == 43
    whole = as_dict(power.pagerank(edges(spark)).ranks)
    assert as_dict(resumed.ranks) == pytest.approx(whole, abs=1e-15)


def test_hot_sources_are_split_without_changing_ranks(spark):
    from linkrank.plans.layout import prepare_layout
    rows = [(0, d) for d in range(1, 40)] + [(d, 0) for d in range(1, 40, 3)] + [(5, 7), (7, 5)]
    df = edges(spark, rows)
    layout = prepare_layout(df, hot_degree=5)
    assert layout.hot_sources.count() == 1
    got = as_dict(power.pagerank(df, layout=layout).ranks)
    layout.release()
    want, _ = dense_power(rows)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-9)


def test_approximate_pagerank_within_one_percent(spark):
    rng = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in rng.integers(0, 40, size=(150, 2))]
    got = {r["id"]: r["score"] for r in approximate_pagerank(edges(spark, rows)).collect()}
    exact, _ = dense_power(rows, eps=1e-15, max_iter=5000)
    total = sum(exact.values())
    for k, v in exact.items():
        assert abs(got[k] - v / total) <= 0.01 * v / total


def test_rank_mass_explains_the_gap(spark):
    ranks = power.pagerank(edges(spark)).ranks
    row = rank_mass(ranks, edges(spark)).first()
    assert row["total"] == pytest.approx(0.6533076236, abs=1e-9)
    assert row["sink_mass"] == pytest.approx(0.0611830464, abs=1e-9)
    assert row["deficit"] == pytest.approx(1 - 0.6533076236, abs=1e-9)


def test_persisted_states_between_cuts_give_the_same_ranks(spark):
    every = as_dict(power.pagerank(edges(spark)).ranks)
    gapped = power.pagerank(edges(spark), cut_every=4)
    assert gapped.num_iterations == 43
    assert as_dict(gapped.ranks) == pytest.approx(every, abs=1e-15)


def test_one_step_mass_recurrence_on_random_graphs(spark):
    from hypothesis import given, settings, strategies as st

    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), min_size=1, max_size=40))
    def check(rows):
        n = len({u for e in rows for u in e})
        sinks = {d for _, d in rows} - {s for s, _ in rows}
        got = as_dict(power.pagerank_step(edges(spark, rows)))
        mass = sum(got.values())
        # Mass after one step: alpha plus the damped mass of the pages that pass rank on.
        assert mass == pytest.approx(0.15 + 0.85 * (1 - len(sinks) / n), abs=1e-12)
        assert min(got.values()) >= 0.15 / n - 1e-15

    check()
