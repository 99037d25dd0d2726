"""Rank writers: order, full precision, refusing or replacing an existing path."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import AnalysisException

from linkrank.sources.writers import write_ranks, write_ranks_by_id
from linkrank.plans.jobs import sort_rank_files


def read_lines(folder):
    out = []
    for f in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(f) as fh:
            out += [ln.rstrip("\n") for ln in fh if ln.strip()]
    return out


def test_best_first_full_precision_and_refusal(spark, tmp_path):
    ranks = spark.createDataFrame([(3, 0.1 + 0.2), (1, 1e-7), (2, 0.1 + 0.2), (4, 2 / 3)], "id long, rank double")
    out = str(tmp_path / "ranks")
    write_ranks(ranks, out)
    got = [ln.split(",") for ln in read_lines(out)]
    assert [int(i) for i, _ in got] == [4, 2, 3, 1]
    assert [float(r) for _, r in got] == [2 / 3, 0.1 + 0.2, 0.1 + 0.2, 1e-7]
    before = sorted(os.listdir(out))
    with pytest.raises(AnalysisException):
        write_ranks(ranks, out)
    assert sorted(os.listdir(out)) == before


def test_by_id_overwrites_only_on_request(spark, tmp_path):
    ranks = spark.createDataFrame([(3, 0.5), (1, 0.25)], "id long, rank double")
    out = str(tmp_path / "by_id")
    write_ranks_by_id(ranks, out, single_file=True)
    assert read_lines(out) == ["1;0.25", "3;0.5"]
    with pytest.raises(AnalysisException):
        write_ranks_by_id(ranks, out)
    write_ranks_by_id(ranks.where("id = 3"), out, overwrite=True)
    assert read_lines(out) == ["3;0.5"]


def test_sort_rank_files_is_numeric(spark):
    rows = [("random-x.csv", 0, "1;9e-07"), ("random-x.csv", 8, "2;0.0005"), ("random-x.csv", 17, "3;1.2e-05"),
            ("random-x.csv", 27, "3;1.2e-05"), ("random-x.csv", 37, "")]
    df = spark.createDataFrame(rows, "file string, pos long, line string")
    got = [(r["position"], r["id"]) for r in sort_rank_files(df).rows.orderBy("position").collect()]
    assert got == [(1, 2), (2, 3), (3, 1)]
