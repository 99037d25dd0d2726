"""Rank support, related pages and the exported adjacency file, on graphs small enough to work out by hand."""

from __future__ import annotations

import glob

import numpy as np
import pytest

from linkrank.plans.jobs import export_adjacency
from linkrank.plans.neighbours import rank_support, related_pages

EDGES = "src long, dst long"


def test_support_splits_the_rank_of_each_source(spark):
    edges = spark.createDataFrame([(1, 9), (1, 9), (1, 2), (1, 3), (2, 9), (9, 9), (3, 1)], EDGES)
    ranks = spark.createDataFrame([(1, 0.4), (2, 0.2), (3, 0.1), (9, 0.3)], "id long, rank double")
    watch = spark.createDataFrame([(9,), (9,), (77,), (None,)], "id long")
    got = {(r.id, r.source): (r.links, r.support, r.share) for r in rank_support(edges, watch, ranks, alpha=0.5).collect()}
    assert set(got) == {(9, 1), (9, 2), (9, 9)}
    assert got[9, 1] == pytest.approx((2, 0.1, 0.1 / 0.35))
    assert got[9, 2] == pytest.approx((1, 0.1, 0.1 / 0.35))
    assert got[9, 9] == pytest.approx((1, 0.15, 0.15 / 0.35))


def test_related_pages_share_their_linking_pages(spark):
    # 10 is linked from 1, 2, 3; 11 from 1, 2; 12 from 3, 4; 13 from 3, 4; 14 only from 5.
    edges = [(1, 10), (1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (3, 12), (4, 12), (3, 13), (4, 13), (5, 14), (10, 10)]
    watch = spark.createDataFrame([(10,), (14,), (10,), (None,)], "id long")
    got = [tuple(r) for r in related_pages(spark.createDataFrame(edges, EDGES), watch, k=2).orderBy("id", "position").collect()]
    assert got == [(10, 1, 11, 2, pytest.approx(2 / 3)), (10, 2, 12, 1, pytest.approx(1 / 4))]


@pytest.mark.parametrize("most", [1, 12])
def test_related_pages_of_sources_that_link_nearly_everywhere(spark, monkeypatch, most):
    monkeypatch.setattr("linkrank.plans.neighbours.HEAVY_PAIRS", 60)
    monkeypatch.setattr("linkrank.plans.neighbours.MOST_HEAVY", most)
    rng = np.random.default_rng(3)
    # Pages 0 to 2 link to most pages, the others to few.
    links = {(s, int(t)) for s in range(3) for t in rng.choice(40, 30, replace=False) if s != t}
    links |= {(int(s), int(t)) for s, t in rng.integers(3, 40, (40, 2)) if s != t}
    into = {t: {s for s, other in links if other == t} for _, t in links}
    want = []
    for w in set(range(0, 40, 4)) & into.keys():
        similar = sorted((-len(into[w] & into[v]) / len(into[w] | into[v]), v) for v in into if v != w and into[w] & into[v])
        want += [(w, i + 1, v, len(into[w] & into[v]), pytest.approx(-s)) for i, (s, v) in enumerate(similar[:4])]
    watch = spark.createDataFrame([(w,) for w in range(0, 40, 4)], "id long")
    got = related_pages(spark.createDataFrame(sorted(links), EDGES), watch, k=4)
    assert [tuple(r) for r in got.orderBy("id", "position").collect()] == sorted(want, key=lambda r: r[:2])


def test_exported_file_reads_back_as_the_same_links(spark, tmp_path):
    edges = [(500, 7), (500, 7), (7, 7), (-3, 500), (500, 10**12)]
    out = str(tmp_path / "adjacency")
    rows = export_adjacency(spark.createDataFrame(edges, EDGES), out)
    files = glob.glob(f"{out}/graph/part-*")
    assert len(files) == 1
    with open(files[0], encoding="utf-8", newline="") as f:
        text = f.read()
    assert text == "4\n2\n1\n1 1 3\n\n"
    ids = {r.number: r.id for r in spark.read.parquet(f"{out}/ids").collect()}
    back = [(ids[i], ids[int(t)]) for i, line in enumerate(text.split("\n")[1:-1]) for t in line.split()]
    assert sorted(back) == sorted(edges)
    assert {r.number: r.line for r in rows.collect()}[3] == ""
    with pytest.raises(FileExistsError):
        export_adjacency(spark.createDataFrame(edges, EDGES), out)


def test_an_empty_graph_exports_no_pages(spark, tmp_path):
    assert export_adjacency(spark.createDataFrame([], EDGES), str(tmp_path / "none")).count() == 0
