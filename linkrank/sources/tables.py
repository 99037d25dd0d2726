"""Typed input tables.

The library reads its inputs as Parquet tables under one folder: ``web_links(src, dst)``,
``graph_lines(file, pos, line)``, ``rank_lines(file, pos, line)``, ``run_ranks(run, id, rank)``,
``watch_nodes(id, label, added_at)``, ``runs(...)`` and ``run_logs(run, logged_at, line)``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass
class CheckedLinks:
    """Result of :func:`validate_web_links`: usable edges and the rows set aside."""

    edges: DataFrame
    quarantine: DataFrame

    def write_quarantine(self, path: str) -> None:
        """Write the rows set aside as their own Parquet table, refusing an existing path."""
        self.quarantine.write.mode("errorifexists").parquet(path)

    def counts(self) -> dict:
        """Kept and quarantined row counts, from one pass over the input."""
        return {"kept": self.edges.count(), "quarantined": self.quarantine.count()}


def validate_web_links(links: DataFrame) -> CheckedLinks:
    """Split a link table into usable edges (both ends set) and quarantined rows.

    Repeated rows stay (they are parallel edges), and so do self-links. Both outputs are plain
    filters of the scan, so Parquet receives the null checks as pushed filters.
    """
    usable = F.col("src").isNotNull() & F.col("dst").isNotNull()
    edges = links.where(usable).select("src", "dst")
    quarantine = links.where(~usable).select("src", "dst")
    return CheckedLinks(edges, quarantine)


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usable edges of ``web_links``: one row per link with both ends set."""
    return validate_web_links(read_table(spark, data_dir, "web_links")).edges
