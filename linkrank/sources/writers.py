"""Writers for rank files: headerless ``id,rank`` best first, and ``id;rank`` in id order.

Scores are written at full precision (the shortest decimal that reads back as the same double).
The global order is produced by Spark's distributed sort; files are written by all tasks in
parallel, and their names follow the order (``part-00000`` holds the best rows). A single file
per output is available on request, at the price of one task writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order(by: str) -> list:
    if by == "rank":
        return [F.col("rank").desc(), F.col("id").asc()]
    if by == "id":
        return [F.col("id").asc(), F.col("rank").desc()]
    raise ValueError("by must be 'rank' or 'id'")


def write_rank_file(ranks: DataFrame, path: str, sep: str = ",", by: str = "rank",
                    single_file: bool = False, group: str | None = None,
                    mode: str = "errorifexists") -> None:
    """Write ``(group?, id, rank)`` as headerless ``id<sep>rank`` lines in the given order.

    With ``group`` each group goes to its own folder ``<path>/<group>=<value>/``. ``mode`` is a
    Spark save mode; the default refuses an existing path and leaves it untouched.
    """
    keys = [group] if group else []
    out = ranks.select(*keys, "id", "rank")
    if single_file:
        out = (out.repartition(*keys) if keys else out.repartition(1)).sortWithinPartitions(*keys, *_order(by))
    else:
        out = out.orderBy(*keys, *_order(by))
    writer = out.write.mode(mode).option("sep", sep).option("header", False)
    if keys:
        writer = writer.partitionBy(*keys)
    writer.csv(path)


def write_ranks(ranks: DataFrame, path: str, single_file: bool = False, group: str | None = None) -> None:
    """Headerless ``id,rank`` CSV, best first (rank descending, id ascending); refuses an existing path."""
    write_rank_file(ranks, path, ",", "rank", single_file, group, "errorifexists")


def write_ranks_by_id(ranks: DataFrame, path: str, single_file: bool = False, group: str | None = None,
                      overwrite: bool = False) -> None:
    """Headerless ``id;rank`` lines by id ascending; an existing path is replaced only if ``overwrite``."""
    write_rank_file(ranks, path, ";", "id", single_file, group, "overwrite" if overwrite else "errorifexists")


def write_lines(lines: DataFrame, path: str, order: list, group: str = "file",
                mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``(group, line, ...)`` as one text output per group value, lines in ``order``.

    An output is a folder of ordered parts written in parallel, or with ``single_file`` one file.
    """
    ordered = lines.repartition(group).sortWithinPartitions(group, *order) if single_file else lines.orderBy(group, *order)
    ordered.select(group, "line").write.mode(mode).partitionBy(group).text(path)
