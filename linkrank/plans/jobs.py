"""End-to-end jobs: parse graph text files, rank every file's graph, write the results.

Each input file is its own graph with file-local ids. All files are ranked together in one loop,
keyed by ``file``: a file that converges is frozen while the others go on, so many small files cost
one job per iteration rather than one loop per file.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import node_set
from linkrank.operators.ranks import number_rows
from linkrank.plans.blocks import LinkBlocks, pack_links
from linkrank.plans.iteration import RankRun
from linkrank.plans import power
from linkrank.session import checkpoint_dir, path_exists, side_by_side
from linkrank.sources import pages, text
from linkrank.sources.writers import write_lines, write_rank_file


@dataclass
class FileJobResult:
    """What a file job produced: result rows, the lines set aside and, for ranking jobs, the run."""

    rows: DataFrame
    quarantine: DataFrame
    run: RankRun | None = None


def refuse_existing(lines: DataFrame, out_path: str | None) -> None:
    """Fail before any work if the output is already there."""
    if out_path and path_exists(lines.sparkSession, out_path):
        raise FileExistsError(f"{out_path} already exists")


def set_aside(parsed: text.Parsed, out_path: str, mode: str = "errorifexists") -> None:
    """Write the malformed lines of a job beside its output, as ``<out_path>-quarantine``."""
    parsed.quarantine.write.mode(mode).parquet(f"{out_path}-quarantine")


METHODS = {
    "power": power.pagerank,
    "deferred_sinks": power.pagerank_deferred_sinks,
    "folded_sources": power.pagerank_folded_sources,
}


def rank_edge_list_files(lines: DataFrame, out_path: str | None = None, method: str = "power",
                         alpha: float = power.DEFAULT_ALPHA, eps: float = power.DEFAULT_EPS,
                         max_iter: int | None = None, single_file: bool = False) -> FileJobResult:
    """Parse every ``*-links.txt`` file, rank its graph, and write ``id,rank`` best first per file.

    ``method`` is ``power``, ``deferred_sinks`` or ``folded_sources``. Rows are
    ``(file, id, rank, position)``; ``run.trace`` has the error of every iteration of every file.
    With ``out_path`` one headerless CSV folder per file is written under it (refusing an existing
    path).
    """
    refuse_existing(lines, out_path)
    parsed = text.parse_edge_list(lines)
    edges = parsed.rows.select("file", "src", "dst")
    run = METHODS[method](edges, alpha=alpha, eps=eps, max_iter=max_iter, group="file")
    ranked = number_rows(run.ranks, [F.col("rank").desc(), F.col("id").asc()], ["file"])
    if out_path:
        write_rank_file(ranked, out_path, ",", "rank", single_file, group="file")
        set_aside(parsed, out_path)
    return FileJobResult(ranked.select("file", "id", "rank", "position"), parsed.quarantine, run)


def rank_named(edges: DataFrame, alpha: float = power.DEFAULT_ALPHA, eps: float = power.DEFAULT_EPS,
               max_iter: int | None = None, group: str | None = None) -> tuple[DataFrame, RankRun]:
    """Power iteration over edges whose ids are text: ``(group?, id, rank)`` and the run over numbers behind it.

    Every id gets a number first, so that the iteration joins numbers and carries no text.
    """
    spark, keys = edges.sparkSession, [group] if group else []
    ids = edges.select(*keys, F.col("src").alias("id")).unionByName(edges.select(*keys, F.col("dst").alias("id"))).distinct()
    # Written once: numbers given anew after a failure would not be the same.
    path = os.path.join(checkpoint_dir(spark), f"text-ids-{uuid.uuid4().hex}")
    ids.withColumn("number", F.monotonically_increasing_id()).write.parquet(path)
    numbers = spark.read.parquet(path)
    for end in ("src", "dst"):
        edges = edges.join(numbers.withColumnRenamed("id", end), [*keys, end]).drop(end).withColumnRenamed("number", end)
    run = power.pagerank(edges, alpha=alpha, eps=eps, max_iter=max_iter, group=group)
    return run.ranks.withColumnRenamed("id", "number").join(numbers, [*keys, "number"]).select(*keys, "id", "rank"), run


def rank_crawled_pages(crawl: DataFrame, out_path: str, alpha: float = power.DEFAULT_ALPHA,
                       eps: float = power.DEFAULT_EPS, max_iter: int | None = None) -> DataFrame:
    """Rank every address of a crawl ``(url, html)``, fetched or only linked to: ``(url, rank, crawled)``.

    The link table ``(src, dst)``, one row per link, is written to ``out_path`` first, so that pages are parsed once;
    an existing path is refused. ``crawled`` tells whether the address is that of a page in the crawl.
    """
    refuse_existing(crawl, out_path)
    pages.page_links(crawl).write.parquet(out_path)
    ranks, _ = rank_named(crawl.sparkSession.read.schema("src string, dst string").parquet(out_path), alpha, eps, max_iter)
    fetched = crawl.select(pages.page_address("url").alias("id")).distinct().withColumn("crawled", F.lit(True))
    return ranks.join(fetched, "id", "left").select(F.col("id").alias("url"), "rank", F.coalesce("crawled", F.lit(False)).alias("crawled"))


def rank_text_id_files(parsed: text.Parsed, out_path: str | None = None, alpha: float = power.DEFAULT_ALPHA,
                       eps: float = power.DEFAULT_EPS, max_iter: int | None = None) -> FileJobResult:
    """Rank each file's graph of edges ``(file, src, dst)`` whose ids are any text, such as names or URLs.

    Rows are ``(file, id, rank, position)``, ties by id in byte order. With ``out_path`` one headerless ``id,rank``
    file per graph is written under it, best first, refusing an existing path.
    """
    refuse_existing(parsed.rows, out_path)
    named, run = rank_named(parsed.rows.select("file", "src", "dst"), alpha, eps, max_iter, "file")
    ranked = number_rows(named, [F.col("rank").desc(), F.col("id").asc()], ["file"])
    if out_path:
        write_rank_file(ranked, out_path, ",", "rank", single_file=True, group="file")
        set_aside(parsed, out_path)
    return FileJobResult(ranked.select("file", "id", "rank", "position"), parsed.quarantine, run)


def rank_numbered_files_single_pass(lines: DataFrame, out_path: str | None = None,
                                    alpha: float = power.DEFAULT_ALPHA, single_file: bool = False) -> FileJobResult:
    """One rank pass per ``*.numbered`` file with the count declared in its header.

    Rows are ``(file, id, rank, position)``; ``run.trace`` holds, per file, the largest change
    against the start rank ``1/D``.
    """
    refuse_existing(lines, out_path)
    parsed = text.parse_numbered(lines)
    adj = parsed.rows
    edges = adj.select("file", "src", F.explode("dsts").alias("dst"))
    listed = adj.select("file", F.col("src").alias("id"))
    declared = text.numbered_headers(lines)
    ranks = power.pagerank_single_pass(edges, declared, alpha, listed=listed, group="file")
    ranked = number_rows(ranks, [F.col("rank").desc(), F.col("id").asc()], ["file"])
    if out_path:
        write_rank_file(ranked, out_path, ",", "rank", single_file, group="file")
        set_aside(parsed, out_path)
    change = ranks.join(F.broadcast(declared), "file").groupBy("file").agg(
        F.max(F.abs(F.col("rank") - 1.0 / F.col("n"))).alias("error"))
    trace = change.select("file", F.lit(0).alias("iteration"), "error")
    files = {r["file"]: 1 for r in declared.select("file").collect()}
    return FileJobResult(ranked.select("file", "id", "rank", "position"), parsed.quarantine,
                         RankRun(ranks, trace, files))


def number_adjacency_files(lines: DataFrame, out_path: str | None = None, single_file: bool = False) -> FileJobResult:
    """Turn positional ``*.graph-txt`` files into numbered ``id.n1 n2`` lines, id order per file.

    The header becomes ``-1.<header>``; nodes without out-links are dropped. Rows are
    ``(file, id, line)`` with ``file`` the input name; with ``out_path`` one text folder per input
    is written, refusing an existing path. It holds ordered parts, or with ``single_file`` one file.
    """
    refuse_existing(lines, out_path)
    parsed = text.parse_adjacency(lines)
    body = parsed.rows.where(F.size("dsts") > 0).select(
        "file", F.col("src").alias("id"),
        F.concat(F.col("src").cast("string"), F.lit("."),
                 F.array_join(F.transform("dsts", lambda d: d.cast("string")), " ")).alias("line"))
    header = text.adjacency_headers(lines).select(
        "file", F.lit(-1).cast("bigint").alias("id"), F.concat(F.lit("-1."), F.col("header")).alias("line"))
    rows = header.unionByName(body)
    if out_path:
        write_lines(rows, out_path, [F.col("id")], single_file=single_file)
        set_aside(parsed, out_path)
    return FileJobResult(rows, parsed.quarantine)


def export_adjacency(edges: DataFrame, out_path: str) -> DataFrame:
    """Number the pages of a graph from 0 and write its positional adjacency file: ``(number, id, line)``.

    Pages are numbered by ascending id. ``<out_path>/graph`` holds one text file, as readers that count lines need it:
    the number of pages, then the targets of page 0, of page 1 and so on, with a blank line for a page without
    out-links. ``<out_path>/ids`` holds ``(number, id)``. Repeated links repeat their target. An existing path is refused.
    """
    refuse_existing(edges, out_path)
    # Numbered once: both ends of the links and the file use the stored table.
    number_rows(node_set(edges).select("id"), ["id"], name="number", start=0).select("number", "id").write.parquet(f"{out_path}/ids")
    ids = edges.sparkSession.read.schema("number long, id long").parquet(f"{out_path}/ids")
    targets = edges.join(ids.select(F.col("id").alias("dst"), F.col("number").alias("target")), "dst")
    lists = targets.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("target")).alias("targets"))
    line = F.coalesce(F.array_join(F.transform("targets", lambda t: t.cast("string")), " "), F.lit(""))
    rows = ids.join(lists, "id", "left").select("number", "id", line.alias("line"))
    header = ids.agg(F.lit(-1).cast("long").alias("number"), F.count(F.lit(1)).cast("string").alias("line"))
    rows.select("number", "line").unionByName(header).repartition(1).sortWithinPartitions("number").select("line").write.text(f"{out_path}/graph")
    return rows


def rank_positional_files_by_id(lines: DataFrame, out_path: str | None = None,
                                alpha: float = power.DEFAULT_ALPHA, eps: float = power.DEFAULT_EPS,
                                max_iter: int | None = None, overwrite: bool = False,
                                single_file: bool = False) -> FileJobResult:
    """Rank each positional ``*.graph-txt`` file by power iteration; write ``id;rank`` by id.

    Nodes are the ids with an out-edge or an in-edge (an id whose line is blank and that nobody
    lists is no node). Damping is ``1 - alpha``. Rows are ``(file, id, rank)``; ``run.trace`` has
    the error per iteration, and the node count per file is ``rows.groupBy("file").count()``.
    """
    refuse_existing(lines, None if overwrite else out_path)
    parsed = text.parse_adjacency(lines)
    edges = parsed.rows.select("file", "src", F.explode("dsts").alias("dst"))
    run = power.pagerank(edges, alpha=alpha, eps=eps, max_iter=max_iter, group="file")
    if out_path:
        mode = "overwrite" if overwrite else "errorifexists"
        write_rank_file(run.ranks, out_path, ";", "id", single_file, group="file", mode=mode)
        set_aside(parsed, out_path, mode)
    return FileJobResult(run.ranks.select("file", "id", "rank"), parsed.quarantine, run)


def sort_rank_files(lines: DataFrame, out_path: str | None = None, single_file: bool = False) -> FileJobResult:
    """Re-order ``random-*`` (``id;rank``, id order) files best first, reading exponents numerically.

    Exact repeated lines count once. Rows are ``(file, position, id, rank)``; with ``out_path``
    each sorted file is written as headerless ``id;rank`` lines.
    """
    refuse_existing(lines, out_path)
    walk_files = lines.where(F.col("file").rlike(r"(^|/)random-"))
    parsed = text.parse_rank_lines(walk_files)
    scores = parsed.rows.select("file", "id", "rank").distinct()
    ranked = number_rows(scores, [F.col("rank").desc(), F.col("id").asc(), F.col("rank").asc()], ["file"])
    if out_path:
        write_rank_file(ranked, out_path, ";", "rank", single_file, group="file")
        set_aside(parsed, out_path)
    return FileJobResult(ranked.select("file", "position", "id", "rank"), parsed.quarantine)


# ------------------------------------------------------------ configured runs

#: Configured runs that go on side by side.
RUNS_AT_ONCE = 4
VALID_METHODS = ("power", "deferred_sinks", "folded_sources", "monte_carlo", "single_pass")


def validate_runs(runs: DataFrame) -> DataFrame:
    """Normalise each configured run's method and check its parameters: ``(run, method, valid, reason)``.

    ``reason`` names the first rule that fails, or is NULL for a valid run.
    """
    method = F.lower(F.trim(F.col("method")))
    a, eps, mi = F.col("alpha"), F.col("eps"), F.col("max_iter")
    rules = [
        (~method.isin(*VALID_METHODS), "unknown method"),
        (~(((a > 0) & (a <= 1)) | ((a == 0) & (method == "power") & mi.isNotNull())),
         "alpha must be in (0, 1], or 0 for power with max_iter"),
        (eps.isNull() | (eps < 0), "eps must be >= 0"),
        (mi.isNotNull() & (mi < 1), "max_iter must be null or >= 1"),
        ((method == "monte_carlo") & F.col("seed").isNull(), "monte_carlo needs a seed"),
        ((method == "single_pass") & (F.col("num_nodes").isNull() | (F.col("num_nodes") < 1)),
         "single_pass needs num_nodes >= 1"),
    ]
    reason = F.lit(None).cast("string")
    for failed, why in reversed(rules):
        reason = F.when(failed, F.lit(why)).otherwise(reason)
    return runs.select("run", method.alias("method"), reason.isNull().alias("valid"), reason.alias("reason"))


def run_configured(edges: DataFrame, config: dict, layout: LinkBlocks | None = None) -> RankRun:
    """Execute one validated run configuration on ``edges``; runs of method ``power`` can share their packed links, ``layout``."""
    from linkrank.plans import walks

    method, alpha, eps = config["method"], config["alpha"], config["eps"]
    max_iter, seed, num_nodes = config["max_iter"], config["seed"], config["num_nodes"]
    if method == "monte_carlo":
        return walks.pagerank_monte_carlo(edges, alpha, eps, max_iter, seed)
    if method == "single_pass":
        ranks = power.pagerank_single_pass(edges, num_nodes, alpha)
        spark = edges.sparkSession
        trace = spark.createDataFrame([], "iteration int, error double")
        return RankRun(ranks, trace, {None: 1})
    fn = METHODS[method]
    if eps == 0 and max_iter is None:
        raise ValueError("eps = 0 needs max_iter")
    shared = {"layout": layout} if method == "power" else {}
    return fn(edges, alpha=alpha, eps=eps, max_iter=max_iter, num_nodes=num_nodes, **shared)


def run_configured_rankings(edges: DataFrame, runs: DataFrame, out_path: str | None = None) -> DataFrame:
    """Validate every configured run, execute the valid ones and store their ranks per run.

    Rows are ``(run, id, rank, iterations)``. The run table is configuration (a handful of rows),
    so it is read to the driver; every run itself is a distributed job. With ``out_path`` each run
    is written as its own partition ``run=<name>`` of a Parquet table, with its trace in
    ``<out_path>/_traces``; a later call skips runs whose partition is already complete, so a
    stopped job resumes without redoing finished runs.
    """
    spark = edges.sparkSession
    checked = validate_runs(runs).join(runs.drop("method"), "run")
    configs = [r.asDict() for r in checked.where("valid").orderBy("run").collect()]
    edges = edges.persist()
    finished = set()
    if out_path and path_exists(spark, os.path.join(out_path, "_done")):
        finished = {r["run"] for r in spark.read.parquet(os.path.join(out_path, "_done")).collect()}
    pending = [c for c in configs if c["run"] not in finished]
    layout = pack_links(edges) if any(c["method"] == "power" for c in pending) else None
    recording = Lock()

    def ranked(cfg: dict) -> DataFrame | None:
        name, run = cfg["run"], run_configured(edges, cfg, layout)
        rows = run.ranks.select(F.lit(name).alias("run"), "id", "rank",
                                F.lit(run.num_iterations).cast("int").alias("iterations"))
        if not out_path:
            return rows.checkpoint(eager=True)
        rows.drop("run").write.mode("overwrite").parquet(os.path.join(out_path, f"run={name}"))
        run.trace.select(F.lit(name).alias("run"), "iteration", "error").write.mode("overwrite").parquet(
            os.path.join(out_path, "_traces", f"of={name}"))
        # Two jobs must not append to one folder at a time.
        with recording:
            spark.createDataFrame([(name,)], "run string").write.mode("append").parquet(
                os.path.join(out_path, "_done"))

    parts = list(side_by_side(spark, {c["run"]: partial(ranked, c) for c in pending}, RUNS_AT_ONCE).values())
    if layout is not None:
        layout.release()
    edges.unpersist()
    if out_path:
        table = spark.read.schema("id long, rank double, iterations int, run string").option("basePath", out_path).parquet(
            *[os.path.join(out_path, f"run={c['run']}") for c in configs]) if configs else None
        if table is None:
            return spark.createDataFrame([], "run string, id long, rank double, iterations int")
        return table.select("run", "id", "rank", "iterations")
    if not parts:
        return spark.createDataFrame([], "run string, id long, rank double, iterations int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
