"""Convergence traces and run summaries recovered from console logs ``(run, logged_at, line)``.

Two log styles are understood: ``Iteration K with error E`` (where ``Iteration 0 with error 1``
marks the start, so later lines of that run report iteration ``K - 1``) and
``End Iteration K with error E``. Lines may arrive late or twice; identical ``(run, line)`` pairs
count once and arrival order plays no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.sizing import bounded_broadcast

NUMBER = r"(-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
PLAIN_PATTERN = r"^Iteration ([0-9]+) with error " + NUMBER + r"\z"
END_PATTERN = r"^End Iteration ([0-9]+) with error " + NUMBER + r"\z"
WALL_PATTERN = r"^wall time " + NUMBER + r"s\z"
NODES_PATTERN = r"^Total nodes: ([0-9]+)\z"
CONVERGED_ERROR = 1e-6


def trace_entries(logs: DataFrame) -> DataFrame:
    """Parsed trace lines, deduplicated: ``(run, style, k, error, marker)``."""
    lines = logs.select("run", "line").distinct()
    plain = lines.where(F.col("line").rlike(PLAIN_PATTERN)).select(
        "run", F.lit("plain").alias("style"),
        F.regexp_extract("line", PLAIN_PATTERN, 1).cast("int").alias("k"),
        F.regexp_extract("line", PLAIN_PATTERN, 2).cast("double").alias("error"))
    end = lines.where(F.col("line").rlike(END_PATTERN)).select(
        "run", F.lit("end").alias("style"),
        F.regexp_extract("line", END_PATTERN, 1).cast("int").alias("k"),
        F.regexp_extract("line", END_PATTERN, 2).cast("double").alias("error"))
    entries = plain.unionByName(end)
    marker = (F.col("style") == "plain") & (F.col("k") == 0) & (F.col("error") == 1.0)
    return entries.withColumn("marker", marker)


def log_convergence_traces(logs: DataFrame) -> DataFrame:
    """Error per run and iteration as printed: ``(run, iteration, error)``.

    A run that printed the start marker has its other ``Iteration K`` lines shifted to ``K - 1``;
    ``End Iteration K`` lines give iteration ``K``. One row per run and iteration.
    """
    entries = trace_entries(logs)
    marked = entries.groupBy("run").agg(F.max(F.col("marker").cast("int")).alias("_has_marker"))
    joined = entries.join(bounded_broadcast(marked), "run")
    iteration = (F.when(F.col("style") == "end", F.col("k"))
                 .when(F.col("_has_marker") == 1, F.col("k") - 1).otherwise(F.col("k")))
    kept = joined.where(~((F.col("_has_marker") == 1) & F.col("marker")))
    return kept.groupBy("run", iteration.cast("int").alias("iteration")).agg(F.max("error").alias("error"))


def run_log_summary(logs: DataFrame) -> DataFrame:
    """One row per logged run: iterations, final error, converged, failed, wall time, nodes, span."""
    trace = log_convergence_traces(logs)
    last = Window.partitionBy("run").orderBy(F.col("iteration").desc())
    per_trace = trace.withColumn("_n", F.row_number().over(last)).groupBy("run").agg(
        F.count(F.lit(1)).cast("int").alias("iterations"),
        F.max(F.when(F.col("_n") == 1, F.col("error"))).alias("final_error"))
    per_line = logs.groupBy("run").agg(
        F.max(F.col("line").startswith("ERROR").cast("int")).alias("_failed"),
        F.max(F.when(F.col("line").rlike(WALL_PATTERN),
                     F.regexp_extract("line", WALL_PATTERN, 1).cast("double"))).alias("wall_seconds"),
        F.max(F.when(F.col("line").rlike(NODES_PATTERN),
                     F.regexp_extract("line", NODES_PATTERN, 1).cast("bigint"))).alias("total_nodes"),
        F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    out = per_line.join(per_trace, "run", "left")
    return out.select(
        "run", F.coalesce(F.col("iterations"), F.lit(0)).cast("int").alias("iterations"), "final_error",
        F.coalesce(F.col("final_error") < CONVERGED_ERROR, F.lit(False)).alias("converged"),
        (F.col("_failed") == 1).alias("failed"), "wall_seconds", "total_nodes", "first_at", "last_at")


def logged_damping_check(logs: DataFrame) -> DataFrame:
    """Per run, the geometric mean of ``error_k / error_{k-1}`` over consecutive iterations.

    For power iteration the ratio approaches the damping ``1 - alpha``; a run logged with alpha
    0.15 that decays near 0.9 or 0.5 was built with another damping. ``(run, decay, steps)``.
    """
    trace = log_convergence_traces(logs)
    prev = Window.partitionBy("run").orderBy("iteration")
    pairs = trace.select(
        "run", "iteration", "error",
        F.lag("iteration").over(prev).alias("_pi"), F.lag("error").over(prev).alias("_pe"))
    ratios = pairs.where((F.col("_pi") == F.col("iteration") - 1) & (F.col("error") > 0) & (F.col("_pe") > 0))
    return ratios.groupBy("run").agg(
        F.exp(F.avg(F.log(F.col("error") / F.col("_pe")))).alias("decay"),
        F.count(F.lit(1)).cast("int").alias("steps"))
