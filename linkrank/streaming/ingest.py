"""Streaming ingest with exactly-once results across restarts.

Each job reads a stream of rows, and each micro-batch is written by ``foreachBatch`` to a folder
named after its batch id, in overwrite mode. The stream's checkpoint records which input files and
batches are done; a batch that is replayed after a failure rewrites the same folder, so every
input row is reflected exactly once. Stateful jobs keep their state in Spark's state store under the
same checkpoint location.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.plans.logs import log_convergence_traces
from linkrank.session import path_exists
from linkrank.sources.text import parse_edge_list, parse_rank_lines


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream table ``<folder>/<name>.parquet``, which may be one file or a folder of part files."""
    path = os.path.join(folder, f"{name}.parquet")
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # A stream takes a single file only by a pattern; this one matches just the table.
    return reader.parquet(path[:-1] + "[t]")


def start_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool,
           output_mode: str = "append") -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def batch_path(root: str, table: str, batch_id: int) -> str:
    return os.path.join(root, table, f"batch={batch_id:09d}")


def read_batches(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame:
    """All rows written so far to a batch-keyed table (empty, with ``schema``, before the first batch)."""
    if not path_exists(spark, os.path.join(root, table)):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(os.path.join(root, table)).drop("batch")


EDGES_SCHEMA = "file string, pos long, src long, dst long"
SCORES_SCHEMA = "file string, pos long, id long, rank double"
QUARANTINE_SCHEMA = "file string, pos long, line string, reason string"


def stream_edge_list_ingest(lines: DataFrame, out_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append the valid edges of streamed edge-list lines to ``<out_root>/edges``.

    Malformed lines go to ``<out_root>/quarantine``. Results: :func:`read_batches`.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_edge_list(batch)
        parsed.rows.write.mode("overwrite").parquet(batch_path(out_root, "edges", batch_id))
        parsed.quarantine.write.mode("overwrite").parquet(batch_path(out_root, "quarantine", batch_id))

    return start_batches(lines, handle, checkpoint, available_now)


def stream_rank_file_ingest(lines: DataFrame, out_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Append the scores of streamed rank-file lines to ``<out_root>/scores`` (quarantine beside it)."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rank_lines(batch)
        parsed.rows.write.mode("overwrite").parquet(batch_path(out_root, "scores", batch_id))
        parsed.quarantine.write.mode("overwrite").parquet(batch_path(out_root, "quarantine", batch_id))

    return start_batches(lines, handle, checkpoint, available_now)


def stream_link_degrees(links: DataFrame, table_root: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep ``(id, out_degree, in_degree)`` current while link rows stream in.

    The counts live in the streaming state store (restart-safe, no double counting); each batch's
    changed counts are upserted into the degree table, which is published as one snapshot folder
    per batch: the previous snapshot minus the changed ids plus their new counts. Read the latest
    with :func:`latest_snapshot`.
    """
    edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
    counts = ends.groupBy("id").agg(F.sum("o").cast("bigint").alias("out_degree"),
                                    F.sum("i").cast("bigint").alias("in_degree"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = _snapshot_before(spark, table_root, batch_id)
        if previous is None:
            merged = batch
        else:
            merged = previous.join(batch.select("id"), "id", "left_anti").unionByName(batch)
        merged.write.mode("overwrite").parquet(batch_path(table_root, "degrees", batch_id))

    return start_batches(counts, handle, checkpoint, available_now, output_mode="update")


def _snapshot_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    if not path_exists(spark, os.path.join(root, "degrees")):
        return None
    table = spark.read.parquet(os.path.join(root, "degrees"))
    earlier = [r["batch"] for r in table.select("batch").distinct().collect() if r["batch"] < batch_id]
    if not earlier:
        return None
    return table.where(F.col("batch") == max(earlier)).drop("batch")


def latest_snapshot(spark: SparkSession, root: str, table: str = "degrees") -> DataFrame:
    """The newest snapshot of a snapshot-per-batch table."""
    data = spark.read.parquet(os.path.join(root, table))
    last = data.agg(F.max("batch")).first()[0]
    return data.where(F.col("batch") == last).drop("batch")


def stream_log_traces(logs: DataFrame, table_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep a trace table ``(run, iteration, error)`` current while log lines stream in.

    Each batch's distinct ``(run, line)`` pairs are stored; the runs touched by the batch are then
    re-derived from all their stored lines and their partitions of ``<table_root>/traces`` replaced.
    Late lines (including a late start marker) and repeated deliveries therefore change nothing
    beyond what the full log implies.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("run", "line").distinct().write.mode("overwrite").parquet(
            batch_path(table_root, "lines", batch_id))
        touched = batch.select("run").distinct()
        stored = spark.read.parquet(os.path.join(table_root, "lines")).drop("batch").join(touched, "run", "left_semi")
        traces = log_convergence_traces(stored)
        (traces.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run").parquet(os.path.join(table_root, "traces")))

    return start_batches(logs, handle, checkpoint, available_now)


def read_traces(spark: SparkSession, table_root: str) -> DataFrame:
    """The current trace table of :func:`stream_log_traces`."""
    if not path_exists(spark, os.path.join(table_root, "traces")):
        return spark.createDataFrame([], "run string, iteration int, error double")
    # Stated, since partition names such as 007 would be read as numbers.
    schema = "iteration int, error double, run string"
    return spark.read.schema(schema).parquet(os.path.join(table_root, "traces")).select("run", "iteration", "error")
