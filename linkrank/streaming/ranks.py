"""Page ranks kept current while links stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.plans.power import DEFAULT_ALPHA
from linkrank.plans.push import STATE_SCHEMA, ranks_of, settled, with_new_links
from linkrank.session import path_exists, remove_path
from linkrank.streaming.ingest import batch_path, start_batches


def batches_before(spark: SparkSession, root: str, table: str, schema: str, batch_id: int | None = None) -> DataFrame:
    """Rows ``(..., batch)`` of the finished batches of a table before ``batch_id`` (all if None)."""
    path = os.path.join(root, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema + ", batch int")
    rows = spark.read.schema(schema + ", batch int").parquet(path)
    return rows if batch_id is None else rows.where(F.col("batch") < batch_id)


def newest(rows: DataFrame) -> DataFrame:
    """The rows of the last batch."""
    last = rows.agg(F.max("batch")).first()[0]
    return rows.where(F.lit(False) if last is None else F.col("batch") == last).drop("batch")


def stream_page_ranks(links: DataFrame, table_root: str, checkpoint: str, alpha: float = DEFAULT_ALPHA,
                      tolerance: float = 0.005, available_now: bool = True) -> StreamingQuery:
    """Keep the rank of every page within ``tolerance`` of its true value while link rows stream in.

    Each batch is stored under ``<table_root>/links``, and the ranks after it under ``<table_root>/ranks``. A batch
    that is replayed after a failure starts again from the ranks before it, so no link is lost or counted twice.
    Rows with a missing end are ignored. Results: :func:`current_ranks`.
    """
    made: list[str] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        usable = batch.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).select("src", "dst")
        usable.write.mode("overwrite").parquet(batch_path(table_root, "links", batch_id))
        new = spark.read.schema("src long, dst long").parquet(batch_path(table_root, "links", batch_id))
        old = batches_before(spark, table_root, "links", "src long, dst long", batch_id).drop("batch")
        before = newest(batches_before(spark, table_root, "ranks", STATE_SCHEMA, batch_id))
        state = settled(with_new_links(before, old, new, alpha), old.unionByName(new), alpha, tolerance)
        path = batch_path(table_root, "ranks", batch_id)
        state.write.mode("overwrite").parquet(path)
        made.append(path)
        # The ranks before this batch stay, in case that it is replayed.
        while len(made) > 2:
            remove_path(spark, made.pop(0))

    return start_batches(links, handle, checkpoint, available_now)


def current_ranks(spark: SparkSession, table_root: str, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """``(id, rank)`` after the last batch of :func:`stream_page_ranks`."""
    return ranks_of(newest(batches_before(spark, table_root, "ranks", STATE_SCHEMA)), alpha)
