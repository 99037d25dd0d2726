"""Marks that spread along links until nothing changes: the search behind regions and clusters of a graph.

A step joins only the marks that changed in the step before with the links, and merges what arrives with what is
known in one shuffle. There are as many steps as links on the longest of the shortest paths that marks take.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir, remove_path


class Stored:
    """Rows written to a new folder in the session's checkpoint folder and read from there, with their true size."""

    def __init__(self, rows: DataFrame):
        self.spark = rows.sparkSession
        self.path = os.path.join(checkpoint_dir(self.spark), f"rows-{uuid.uuid4().hex}")
        rows.write.parquet(self.path)
        self.rows = self.spark.read.schema(rows.schema).parquet(self.path)

    def delete(self) -> None:
        remove_path(self.spark, self.path)


def flood(links: DataFrame, marks: DataFrame, sent: Column, merged: Callable[[str], Column]) -> DataFrame:
    """Carry ``marks(id, mark)`` along ``links(src, dst, ...)`` until no mark changes: ``(id, mark)`` of all nodes reached.

    ``sent`` is the mark that a link passes on, made from ``mark`` and the link's columns. ``merged`` is the aggregate
    that joins the marks met at a node; a mark that comes twice must not count twice, as with ``F.min`` or ``F.bit_or``.
    """
    state, fresh = Stored(marks.select("id", "mark", F.lit(True).alias("fresh"))), 1
    while fresh:
        arriving = state.rows.where("fresh").select(F.col("id").alias("src"), "mark").join(links, "src").select(F.col("dst").alias("id"), sent.alias("mark"))
        known = state.rows.select("id", "mark", F.col("mark").alias("old"))
        met = known.unionByName(arriving, allowMissingColumns=True).groupBy("id").agg(merged("mark").alias("mark"), F.max("old").alias("old"))
        # Counted while the step is written, so that each step is one job.
        changes = Observation()
        after = Stored(met.select("id", "mark", (~F.col("mark").eqNullSafe(F.col("old"))).alias("fresh")).observe(changes, F.count_if("fresh").alias("fresh")))
        fresh = changes.get["fresh"]
        state.delete()
        state = after
    return state.rows.select("id", "mark")
