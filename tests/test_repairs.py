"""Nothing is lost or repeated at the edges of a job: part files, set-aside rows, stops, odd line ends."""

from __future__ import annotations

import glob
import os

import pytest

from linkrank import queries
from linkrank.operators import ranks
from linkrank.plans import analysis, jobs
from linkrank.session import checkpoint_dir
from linkrank.streaming import ingest

LINES = "file string, pos long, line string"


def last_output(spark, name: str) -> str:
    folder = checkpoint_dir(spark).removeprefix("file:")
    return max(glob.glob(os.path.join(folder, "linkrank-out", f"{name}-*")), key=os.path.getmtime)


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_tables_of_part_files(spark, tmp_path, parts):
    rows = [(f"{i}-links.txt", 0, f"{i}\t{i + 1}") for i in range(9)]
    spark.createDataFrame(rows, LINES).repartition(parts).write.parquet(f"{tmp_path}/graph_lines.parquet")
    stream = ingest.table_stream(spark, str(tmp_path), "graph_lines")
    ingest.stream_edge_list_ingest(stream, f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    assert ingest.read_batches(spark, f"{tmp_path}/out", "edges", ingest.EDGES_SCHEMA).count() == 9


def test_streams_read_a_table_of_one_file(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.001")
    ingest.stream_edge_list_ingest(ingest.table_stream(spark, folder, "graph_lines"), f"{tmp_path}/out", f"{tmp_path}/ck").awaitTermination()
    assert ingest.read_batches(spark, f"{tmp_path}/out", "edges", ingest.EDGES_SCHEMA).count() == queries.read_edge_list(spark, folder).count() > 0


def test_rows_set_aside_are_written(spark, tmp_path):
    spark.createDataFrame([(1, 2), (3, None)], "src long, dst long").write.parquet(f"{tmp_path}/web_links.parquet")
    spark.createDataFrame([("a-links.txt", 0, "1\t2"), ("a-links.txt", 4, "bad")], LINES).write.parquet(f"{tmp_path}/graph_lines.parquet")
    assert queries.validated_links(spark, str(tmp_path)).count() == queries.read_edge_list(spark, str(tmp_path)).count() == 1
    assert [tuple(r) for r in spark.read.parquet(last_output(spark, "validate_web_links-quarantine")).collect()] == [(3, None)]
    assert [tuple(r)[:3] for r in spark.read.parquet(last_output(spark, "read_edge_list-quarantine")).collect()] == [("a-links.txt", 4, "bad")]
    lines = spark.createDataFrame([("random-1.csv", 0, "1;0.5"), ("random-1.csv", 6, "x")], LINES)
    jobs.sort_rank_files(lines, f"{tmp_path}/sorted")
    assert spark.read.parquet(f"{tmp_path}/sorted-quarantine").count() == 1
    with pytest.raises(FileExistsError):
        jobs.sort_rank_files(lines, f"{tmp_path}/sorted")


def test_a_run_published_without_scores_has_no_rows_left(spark, tmp_path):
    schema, table = "run string, id long, rank double", f"{tmp_path}/published"
    ranks.publish_run_ranks(spark.createDataFrame([("007", 1, 0.5), ("008", 1, 0.4)], schema), table)
    ranks.publish_run_ranks(spark.createDataFrame([("007", 1, None)], schema), table)
    assert [tuple(r) for r in ranks.read_published(spark, table).collect()] == [("008", 1, 0.4)]


def test_the_error_bound_holds_for_any_number_of_rounds(spark):
    edges = spark.createDataFrame([(i, j % 60) for i in range(60) for j in (i + 1, i * 7, 0)], "src long, dst long")
    found = analysis.walk_vs_power_error_bound(edges, rounds=(1, 5)).collect()
    assert all(r.bound >= r.max_abs_diff for r in found) and found[1].bound <= found[0].bound
