"""Rank-vector operators: exact positions under skew, top-k ties, normalisation and run errors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from linkrank.operators import ranks as ops
from linkrank.plans.analysis import positions_of


def test_positions_exact_when_one_group_holds_most_rows(spark):
    rng = random.Random(5)
    rows = [("big", i, float(rng.randint(0, 50))) for i in range(3000)]
    rows += [("small", i, float(rng.randint(0, 5))) for i in range(40)]
    df = spark.createDataFrame(rows, "run string, id long, rank double").repartition(13)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "9")
        got = {(r["run"], r["id"]): r["position"] for r in ops.sort_ranks(df, group=["run"]).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    want = {}
    for run in ("big", "small"):
        ordered = sorted((r for r in rows if r[0] == run), key=lambda r: (-r[2], r[1]))
        want.update({(run, r[1]): p for p, r in enumerate(ordered, start=1)})
    assert got == want


def test_best_scores_top_k_and_shares_ignore_null_and_repeats(spark):
    rows = [("a", 1, 0.5), ("a", 1, 0.7), ("a", 2, None), ("a", 3, 0.7), ("a", 4, 0.1), ("b", 9, 0.2), ("b", 9, 0.2)]
    df = spark.createDataFrame(rows, "run string, id long, rank double")
    best = ops.best_scores(df)
    top = [(r["run"], r["position"], r["id"]) for r in ops.top_k(best, 2, group=["run"]).orderBy("run", "position").collect()]
    assert top == [("a", 1, 1), ("a", 2, 3), ("b", 1, 9)]
    shares = {(r["run"], r["id"]): r["rank"] for r in ops.normalize_scores(best, by=["run"]).collect()}
    assert shares[("a", 1)] == pytest.approx(0.7 / 1.5) and shares[("b", 9)] == pytest.approx(1.0)
    assert ("a", 2) not in shares


def test_pair_errors_read_missing_scores_as_zero(spark):
    rows = [("x", 1, 0.5), ("x", 2, 0.25), ("y", 1, 0.4), ("y", 3, 0.3)]
    best = ops.best_scores(spark.createDataFrame(rows, "run string, id long, rank double"))
    got = {(r["old_run"], r["new_run"]): r["error"] for r in ops.run_pair_errors(best, ["x", "y"]).collect()}
    assert got == {("x", "y"): pytest.approx(0.3), ("y", "x"): pytest.approx(0.3)}
    delta = {r["id"]: r["delta"] for r in ops.rank_delta(best.where("run = 'x'"), best.where("run = 'y'")).collect()}
    assert delta == pytest.approx({1: 0.1, 2: 0.25, 3: 0.3})
    assert ops.max_error(best.where("run = 'x'"), best.where("run = 'y'")).first()["error"] == pytest.approx(0.3)


def test_positions_of_a_few_ids_need_no_sort(spark):
    ranks = spark.createDataFrame([(5, 0.5), (2, 0.5), (9, 0.1), (7, None), (1, None), (4, 0.9)], "id long, rank double")
    found = positions_of(ranks, spark.createDataFrame([(5,), (7,), (4,), (33,)], "id long"))
    assert sorted(tuple(r) for r in found.collect()) == [(4, 1), (5, 3), (7, 6)]
    assert "Sort" not in found._jdf.queryExecution().optimizedPlan().toString()
