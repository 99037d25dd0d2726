"""Streaming jobs reflect every input row exactly once, also when restarted on the same checkpoint."""

from __future__ import annotations

import os

from linkrank.plans.logs import log_convergence_traces
from linkrank.streaming import ingest


def _write(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_edge_ingest_restart_does_not_repeat(spark, tmp_path):
    src = str(tmp_path / "in")
    os.makedirs(src)
    rows = [("a-links.txt", 0, "0\t1"), ("a-links.txt", 4, "x"), ("a-links.txt", 6, "2\t3")]
    _write(spark, rows, "file string, pos long, line string", src, "part1")
    schema = spark.read.parquet(os.path.join(src, "part1")).schema
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        ingest.stream_edge_list_ingest(stream, out, ck).awaitTermination()

    run()
    _write(spark, [("b-links.txt", 0, "5\t6")], "file string, pos long, line string", src, "part2")
    run()
    run()
    got = sorted(tuple(r) for r in ingest.read_batches(spark, out, "edges", ingest.EDGES_SCHEMA).collect())
    assert got == [("a-links.txt", 0, 0, 1), ("a-links.txt", 6, 2, 3), ("b-links.txt", 0, 5, 6)]
    assert ingest.read_batches(spark, out, "quarantine", ingest.QUARANTINE_SCHEMA).count() == 1


def test_link_degrees_across_batches(spark, tmp_path):
    src = str(tmp_path / "links")
    os.makedirs(src)
    _write(spark, [(1, 2), (1, 2), (2, None)], "src long, dst long", src, "p1")
    schema = spark.read.parquet(os.path.join(src, "p1")).schema
    out, ck = str(tmp_path / "deg"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(schema).parquet(os.path.join(src, "*"))
        ingest.stream_link_degrees(stream, out, ck).awaitTermination()

    run()
    _write(spark, [(2, 1), (3, 3)], "src long, dst long", src, "p2")
    run()
    got = sorted(tuple(r) for r in ingest.latest_snapshot(spark, out).select("id", "out_degree", "in_degree").collect())
    assert got == [(1, 2, 1), (2, 1, 2), (3, 1, 1)]


def test_log_traces_with_a_late_marker(spark, tmp_path):
    src = str(tmp_path / "logs")
    os.makedirs(src)
    schema = "run string, logged_at timestamp, line string"
    _write(spark, [("r", None, "Iteration 1 with error 0.5"), ("r", None, "Iteration 2 with error 0.25")], schema, src, "p1")
    stream_schema = spark.read.parquet(os.path.join(src, "p1")).schema
    out, ck = str(tmp_path / "traces"), str(tmp_path / "ck")

    def run():
        stream = spark.readStream.schema(stream_schema).parquet(os.path.join(src, "*"))
        ingest.stream_log_traces(stream, out, ck).awaitTermination()

    run()
    _write(spark, [("r", None, "Iteration 0 with error 1"), ("r", None, "Iteration 2 with error 0.25")], schema, src, "p2")
    run()
    got = sorted(tuple(r) for r in ingest.read_traces(spark, out).collect())
    assert got == [("r", 0, 0.5), ("r", 1, 0.25)]
    all_lines = spark.read.parquet(os.path.join(src, "*"))
    assert sorted(tuple(r) for r in log_convergence_traces(all_lines).collect()) == got
