"""Operators on score vectors ``(run?, id, rank)``: cleaning, ordering, positions, comparison.

Positions are computed without gathering a group into one task: the rows are range-partitioned
and sorted by Spark, each row gets its index inside its sorted partition, and a small table of
per-partition counts (at most one row per partition and group) supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import path_exists
from linkrank.operators.sizing import bounded_broadcast
from linkrank.session import checkpoint_dir

# Offset tables up to this many rows are broadcast; larger ones are joined with a shuffle.
OFFSETS_BROADCAST_ROWS = 200_000


def _cols(cols) -> list:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order: list, group: list[str] | tuple = (), name: str = "position",
                start: int = 1) -> DataFrame:
    """Add ``name``: the place of each row within its ``group`` in the given ``order``.

    ``order`` must make the order total (end it with a unique key) for stable results. The work is a
    distributed sort; no group is ever held by a single task, so a group holding a large share of
    all rows costs the same as many small ones.
    """
    group = list(group)
    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*_cols(group), *_cols(order))
              .withColumn("_mono", F.monotonically_increasing_id())
              .checkpoint(eager=True)
              .withColumn("_part", F.shiftright("_mono", 33)))
    stats = tagged.groupBy("_part", *group).agg(F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select("_part", *group, "_first",
                           F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if stats.count() <= OFFSETS_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = tagged.join(offsets, ["_part", *group])
    pos = (F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(start)).cast("bigint")
    return joined.withColumn(name, pos).drop("_part", "_mono", "_first", "_offset")


def best_scores(run_ranks: DataFrame, by: str = "run") -> DataFrame:
    """One score per ``(by, id)``: the largest non-null rank; ids with only null ranks drop out."""
    return (run_ranks.where(F.col("rank").isNotNull())
            .groupBy(by, "id").agg(F.max("rank").alias("rank")))


def normalize_scores(scores: DataFrame, value_col: str = "rank", by: list[str] | tuple = ()) -> DataFrame:
    """Divide each score by the total of its ``by`` group so every group sums to one.

    Without groups the total is one scalar; with groups the totals form one row per group and are
    joined back by broadcast.
    """
    by = list(by)
    if not by:
        total = scores.agg(F.sum(value_col)).first()[0]
        return scores.select(*[c for c in scores.columns if c != value_col],
                             (F.col(value_col) / F.lit(total)).alias("rank"))
    totals = scores.groupBy(*by).agg(F.sum(value_col).alias("_total"))
    return scores.join(bounded_broadcast(totals), by).select(
        *[c for c in scores.columns if c != value_col],
        (F.col(value_col) / F.col("_total")).alias("rank"))


def sort_ranks(ranks: DataFrame, by: str = "rank", group: list[str] | tuple = ()) -> DataFrame:
    """Order scores best first (``by="rank"``: rank descending, id ascending) or by id ascending.

    Adds an explicit 1-based ``position`` so the order survives any later repartitioning.
    """
    if by == "rank":
        order = [F.col("rank").desc(), F.col("id").asc()]
    elif by == "id":
        order = [F.col("id").asc(), F.col("rank").desc()]
    else:
        raise ValueError("by must be 'rank' or 'id'")
    return number_rows(ranks, order, group)


def top_k(ranks: DataFrame, k: int = 10, group: list[str] | tuple = ()) -> DataFrame:
    """The ``k`` best rows (rank descending, ties to the smaller id) with ``position`` 1..k.

    Without groups this plans as a single take-ordered; with groups Spark limits each group inside
    every map task before the shuffle, so at most ``k`` rows per group and task move.
    """
    group = list(group)
    w = Window.partitionBy(*group).orderBy(F.col("rank").desc(), F.col("id").asc())
    if not group:
        best = ranks.orderBy(F.col("rank").desc(), F.col("id").asc()).limit(k)
        return best.withColumn("position", F.row_number().over(w).cast("int"))
    return ranks.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k).withColumn(
        "position", F.col("position").cast("int"))


def rank_positions(ranks: DataFrame) -> DataFrame:
    """Every node with its 1-based place by rank descending, then id: ``(id, rank, position)``."""
    return sort_ranks(ranks.select("id", "rank"), by="rank")


def merge_ranks(*parts: DataFrame) -> DataFrame:
    """UNION ALL of score vectors for disjoint node sets."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def lookup_nodes(ranks: DataFrame, ids: DataFrame | list) -> DataFrame:
    """Rows of ``ranks`` whose id is in ``ids`` (a table with an ``id`` column, or a list)."""
    if isinstance(ids, list):
        return ranks.where(F.col("id").isin(ids))
    return ranks.join(ids.select("id"), "id", "left_semi")


def restrict_ranks(ranks: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows of ``ranks`` whose id is in ``nodes(id)`` (a semi-join; repeated ids do not repeat rows)."""
    return ranks.join(nodes.select("id"), "id", "left_semi")


def rank_delta(old: DataFrame, new: DataFrame) -> DataFrame:
    """Absolute change per node, a node missing on one side counting as 0 there: ``(id, delta)``."""
    both = old.select("id", F.col("rank").alias("_old")).join(
        new.select("id", F.col("rank").alias("_new")), "id", "full")
    return both.select("id", F.abs(F.coalesce("_new", F.lit(0.0)) - F.coalesce("_old", F.lit(0.0))).alias("delta"))


def max_error(old: DataFrame, new: DataFrame) -> DataFrame:
    """The convergence measure: largest absolute change of any node, one row ``(error)``."""
    return rank_delta(old, new).agg(F.coalesce(F.max("delta"), F.lit(0.0)).alias("error"))


def run_pair_errors(scores: DataFrame, runs: list[str]) -> DataFrame:
    """Largest change between every ordered pair of distinct runs: ``(old_run, new_run, error)``.

    The scores are pivoted to one row per id with a column per run, then every pair is one
    expression of a single aggregation, so the table is read and shuffled once however many
    runs there are.
    """
    wide = scores.groupBy("id").pivot("run", runs).agg(F.max("rank"))
    exprs, pairs = [], []
    for i, a in enumerate(runs):
        for j, b in enumerate(runs):
            if a == b:
                continue
            name = f"_e{i}_{j}"
            exprs.append(F.coalesce(F.max(F.abs(F.coalesce(F.col(f"`{b}`"), F.lit(0.0))
                                               - F.coalesce(F.col(f"`{a}`"), F.lit(0.0)))),
                                    F.lit(0.0)).alias(name))
            pairs.append((a, b, name))
    if not pairs:
        return scores.sparkSession.createDataFrame([], "old_run string, new_run string, error double")
    row = wide.agg(*exprs)
    stacked = [F.struct(F.lit(a).alias("old_run"), F.lit(b).alias("new_run"), F.col(n).alias("error"))
               for a, b, n in pairs]
    return row.select(F.explode(F.array(*stacked)).alias("p")).select("p.*")


def publish_run_ranks(scores: DataFrame, table_path: str) -> dict:
    """Merge run scores into a published table keyed by ``(run, id)``, partitioned by run.

    Null ranks are not published, exact repeats count once, and of several ranks for one
    ``(run, id)`` the largest is kept. Publishing a run replaces all earlier rows of that run (a
    dynamic partition overwrite); other runs stay untouched, and publishing the same input again
    changes nothing. Returns the counts of rows inserted, updated and skipped (unchanged).
    """
    spark = scores.sparkSession
    incoming = best_scores(scores).checkpoint(eager=True)
    existing = spark.createDataFrame([], "run string, id long, _old double")
    if path_exists(spark, table_path):
        existing = read_published(spark, table_path).withColumnRenamed("rank", "_old")
        existing = existing.join(incoming.select("run").distinct(), "run", "left_semi")
    compared = incoming.join(existing, ["run", "id"], "left").agg(
        F.count(F.when(F.col("_old").isNull(), 1)).alias("inserted"),
        F.count(F.when(F.col("_old").isNotNull() & (F.col("_old") != F.col("rank")), 1)).alias("updated"),
        F.count(F.when(F.col("_old") == F.col("rank"), 1)).alias("skipped")).first().asDict()
    # A run without any score gets one row without an id, which replaces its earlier rows.
    unscored = scores.select("run").distinct().join(incoming.select("run").distinct(), "run", "left_anti").select(
        "run", F.lit(None).cast("long").alias("id"), F.lit(None).cast("double").alias("rank"))
    (incoming.select("run", "id", "rank").unionByName(unscored).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(table_path))
    return compared


def read_published(spark: SparkSession, table_path: str) -> DataFrame:
    """The scores ``(run, id, rank)`` of a table that :func:`publish_run_ranks` wrote."""
    table = spark.read.schema("id long, rank double, run string").parquet(table_path)
    return table.where(F.col("id").isNotNull()).select("run", "id", "rank")
