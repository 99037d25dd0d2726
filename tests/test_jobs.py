"""Configured runs and publishing: validation, resumable execution, idempotent merges."""

from __future__ import annotations

import datetime

import pytest

from linkrank.operators.ranks import publish_run_ranks
from linkrank.plans import blocks, jobs, power

TINY = [(0, 1), (0, 2), (0, 2), (1, 2), (1, 3), (2, 0), (5, 0), (5, 6), (6, 6), (6, 2)]
RUN_SCHEMA = ("run string, method string, alpha double, eps double, max_iter int, seed long, "
              "num_nodes long, created_at timestamp, note string")
WHEN = datetime.datetime(2026, 3, 1)


def runs(spark):
    rows = [
        ("base", " Power", 0.15, 1e-6, None, None, None, WHEN, None),
        ("five", "power", 0.15, 1e-6, 5, None, None, WHEN, None),
        ("walk", "monte_carlo", 0.15, 1e-6, 3, 42, None, WHEN, None),
        ("nowalkseed", "monte_carlo", 0.15, 1e-6, 3, None, None, WHEN, None),
        ("zero", "power", 0.0, 0.0, 4, None, None, WHEN, None),
        ("bad", "power", 1.5, 1e-6, None, None, None, WHEN, None),
        ("odd", "pagerank", 0.15, 1e-6, None, None, None, WHEN, None),
        ("onepass", "single_pass", 0.15, 1e-6, 1, None, 7, WHEN, None),
    ]
    return spark.createDataFrame(rows, RUN_SCHEMA)


def test_validation_reasons(spark):
    got = {r["run"]: (r["method"], r["valid"], r["reason"]) for r in jobs.validate_runs(runs(spark)).collect()}
    assert got["base"] == ("power", True, None)
    assert got["zero"][1] is True
    assert got["bad"][1] is False and "alpha" in got["bad"][2]
    assert got["odd"][2] == "unknown method"
    assert got["nowalkseed"][2] == "monte_carlo needs a seed"


def test_configured_runs_resume_without_redoing(spark, tmp_path):
    edges = spark.createDataFrame(TINY, "src long, dst long")
    out = str(tmp_path / "runs")
    first = jobs.run_configured_rankings(edges, runs(spark).where("run IN ('base', 'five')"), out)
    assert {r["run"]: r["iterations"] for r in first.select("run", "iterations").distinct().collect()} == {"base": 43, "five": 5}
    table = jobs.run_configured_rankings(edges, runs(spark), out)
    iters = {r["run"]: r["iterations"] for r in table.select("run", "iterations").distinct().collect()}
    assert iters == {"base": 43, "five": 5, "walk": 3, "zero": 4, "onepass": 1}
    done = spark.read.parquet(out + "/_done").collect()
    assert sorted(r["run"] for r in done) == ["base", "five", "onepass", "walk", "zero"]
    onepass = {r["id"]: r["rank"] for r in table.where("run = 'onepass'").collect()}
    assert onepass[0] == pytest.approx(0.2035714286, abs=1e-9)


def test_publish_is_idempotent_and_replaces_whole_runs(spark, tmp_path):
    path = str(tmp_path / "published")
    first = spark.createDataFrame([("a", 1, 0.5), ("a", 1, 0.7), ("a", 2, None), ("b", 1, 0.1), ("b", 1, 0.1)],
                                  "run string, id long, rank double")
    counts = publish_run_ranks(first, path)
    assert counts == {"inserted": 2, "updated": 0, "skipped": 0}
    assert publish_run_ranks(first, path) == {"inserted": 0, "updated": 0, "skipped": 2}
    again = spark.createDataFrame([("a", 3, 0.2), ("a", 1, 0.9)], "run string, id long, rank double")
    assert publish_run_ranks(again, path) == {"inserted": 1, "updated": 1, "skipped": 0}
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("run", "id", "rank").collect())
    assert got == [("a", 1, 0.9), ("a", 3, 0.2), ("b", 1, 0.1)]


def test_power_runs_share_packed_links(spark, monkeypatch):
    packed = []

    def pack(edges, *more):
        packed.append(edges)
        return blocks.pack_links(edges, *more)

    monkeypatch.setattr(jobs, "pack_links", pack, raising=False)
    monkeypatch.setattr(power, "pack_links", pack)
    table = jobs.run_configured_rankings(spark.createDataFrame(TINY, "src long, dst long"), runs(spark).where("run IN ('five', 'zero')"))
    assert {(r["run"], r["iterations"]) for r in table.select("run", "iterations").distinct().collect()} == {("five", 5), ("zero", 4)}
    assert len(packed) == 1
