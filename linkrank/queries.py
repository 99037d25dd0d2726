"""Ready-made jobs over a data folder, one function of ``(spark, data_dir)`` per question.

``data_dir`` holds the Parquet tables ``web_links``, ``graph_lines``, ``rank_lines``,
``run_ranks``, ``watch_nodes``, ``runs`` and ``run_logs``. Every function reads whole tables and
returns a DataFrame; jobs that also write files or tables put them in a fresh folder under the
session's checkpoint folder and return rows describing what they wrote.

Defaults throughout: teleport probability 0.15, convergence threshold 1e-6 on the largest change
per page, random-walk seed 42.
"""

from __future__ import annotations

import logging
import os
import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph, ranks as rank_ops
from linkrank.plans import analysis, jobs, logs, neighbours, power
from linkrank.plans.blocks import LinkBlocks, pack_links
from linkrank.session import checkpoint_dir, side_by_side
from linkrank.sources import text
from linkrank.sources.tables import read_edges, read_table, validate_web_links
from linkrank.sources.writers import write_ranks as write_ranks_csv
from linkrank.sources.writers import write_ranks_by_id as write_ranks_by_id_csv
from linkrank.streaming import ingest
from linkrank.streaming import ranks as rank_stream

log = logging.getLogger(__name__)

ALPHA = 0.15
EPS = 1e-6
SEED = 42
WALK_ROUNDS = 40
CAP = 1_010_000
DECLARED_NODES = 10_000_000
BASELINE_RUN = "snap-2026-02-power-a0.15"
OTHER_RUN = "snap-2026-02-power-a0.10"
SWEEP_ALPHAS = (0.10, 0.15, 0.50)


def output_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for a job's outputs under the session's (shared) checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), "linkrank-out", f"{name}-{uuid.uuid4().hex}")


# ------------------------------------------------------------------ graph structure

def validated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable link rows (both ends set); rows with a missing end are written to a table of their own."""
    checked = validate_web_links(read_table(spark, data_dir, "web_links"))
    checked.write_quarantine(output_folder(spark, "validate_web_links-quarantine"))
    log.info("link rows: %s", checked.counts())
    return checked.edges


def graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of nodes and edges of the link graph."""
    return graph.graph_size(read_edges(spark, data_dir))


def node_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct pages with the side of a link they appear on."""
    return graph.node_set(read_edges(spark, data_dir))


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links leaving each page that has out-links."""
    return graph.out_degrees(read_edges(spark, data_dir))


def sink_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are linked to but link nowhere."""
    return graph.sink_nodes(read_edges(spark, data_dir))


def source_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that link out but receive no links."""
    return graph.source_nodes(read_edges(spark, data_dir))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row structural profile of the link table."""
    return graph.graph_profile(read_table(spark, data_dir, "web_links"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of pages per out-degree and per in-degree."""
    return graph.degree_distribution(read_edges(spark, data_dir))


def cap_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links with both ends below the cap of 1,010,000."""
    return graph.cap_graph(read_edges(spark, data_dir), CAP)


def drop_isolated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Of ids 0 .. 1,009,999, those that take part in a link."""
    return graph.drop_isolated(read_edges(spark, data_dir), CAP)


def to_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One adjacency row per page with out-links, targets sorted, repeats kept."""
    return graph.to_adjacency(read_edges(spark, data_dir))


def to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows flattened back into edges (the round trip of the grouping)."""
    return graph.to_edges(graph.to_adjacency(read_edges(spark, data_dir)))


def restrict_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links leaving pages on the watch list."""
    watched = read_table(spark, data_dir, "watch_nodes").select("id")
    return graph.restrict_edges(read_edges(spark, data_dir), watched, on="src")


# ------------------------------------------------------------------ rank building blocks

def initial_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start rank 1/N and teleport share 0.15/N of every node."""
    return power.initial_ranks(read_edges(spark, data_dir), ALPHA)


def contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rank each link passes on in the first update."""
    return power.contributions(read_edges(spark, data_dir), alpha=ALPHA)


def folded_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constant inflow per page with in-links when source pages are held at the teleport share."""
    return power.folded_base(read_edges(spark, data_dir), ALPHA)


def merge_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with out-links at 1/N merged with sinks at 0.15/N."""
    deg = graph.node_degrees(read_edges(spark, data_dir))
    n = deg.count()
    linking = deg.where("out_degree > 0").select("id", F.lit(1.0 / n if n else 0.0).alias("rank"))
    sinks = deg.where("out_degree = 0").select("id", F.lit(ALPHA / n if n else 0.0).alias("rank"))
    return rank_ops.merge_ranks(linking, sinks)


# ------------------------------------------------------------------ ranking methods

def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-iteration PageRank of every page of the link graph."""
    return power.pagerank(read_edges(spark, data_dir), ALPHA, EPS).ranks


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One power-iteration update from the uniform start."""
    return power.pagerank_step(read_edges(spark, data_dir), alpha=ALPHA)


def pagerank_deferred_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power iteration on pages with out-links; sinks ranked once at the end."""
    return power.pagerank_deferred_sinks(read_edges(spark, data_dir), ALPHA, EPS).ranks


def pagerank_folded_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power iteration with source pages held at the teleport share and folded into a base."""
    return power.pagerank_folded_sources(read_edges(spark, data_dir), ALPHA, EPS).ranks


def pagerank_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-pass estimate with a declared node count of 10,000,000."""
    return power.pagerank_single_pass(read_edges(spark, data_dir), DECLARED_NODES, ALPHA)


def capped_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of the slice of the crawl with ids below 1,010,000."""
    return power.pagerank(graph.cap_graph(read_edges(spark, data_dir), CAP), ALPHA, EPS).ranks


def approximate_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised PageRank guaranteed within 1% of every page's exact value."""
    return analysis.approximate_pagerank(read_edges(spark, data_dir), ALPHA, 0.01)


def top_ranked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-ranked pages by power iteration."""
    ranks = power.pagerank(read_edges(spark, data_dir), ALPHA, EPS).ranks
    return rank_ops.top_k(ranks, 10).select("position", "id", "rank")


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's 1-based place in the power-iteration ranking."""
    return rank_ops.rank_positions(power.pagerank(read_edges(spark, data_dir), ALPHA, EPS).ranks)


def normalized_power_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Power-iteration ranks divided by their total."""
    return analysis.normalized_power_ranks(read_edges(spark, data_dir), ALPHA, EPS)


def _power_methods(edges: DataFrame, layout: LinkBlocks) -> dict:
    """A function for each power method that ranks ``edges``, whose packed links they share."""
    methods = {"power": power.pagerank, "deferred_sinks": power.pagerank_deferred_sinks, "folded_sources": power.pagerank_folded_sources}
    return {name: partial(method, edges, ALPHA, EPS, layout=layout) for name, method in methods.items()}


def alpha_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks and iteration counts for teleport probabilities 0.10, 0.15 and 0.50."""
    rows, _ = analysis.alpha_sweep(read_edges(spark, data_dir), SWEEP_ALPHAS, EPS)
    return rows


def alpha_rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the top ten at alpha 0.15 move at alpha 0.10 and 0.50."""
    _, runs = analysis.alpha_sweep(read_edges(spark, data_dir), SWEEP_ALPHAS, EPS)
    others = {a: r.ranks for a, r in runs.items() if a != ALPHA}
    table = analysis.shift_table(runs[ALPHA].ranks, others, 10, label="alpha")
    return table.select("id", F.col("alpha").cast("double"), F.col("baseline_position").cast("int"),
                        "position", "shift")


def compare_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error curves for alpha 0.10, 0.15 and 0.50, one row per iteration."""
    _, runs = analysis.alpha_sweep(read_edges(spark, data_dir), SWEEP_ALPHAS, EPS)
    names = {0.10: "error_a010", 0.15: "error_a015", 0.50: "error_a050"}
    return analysis.compare_convergence({names[a]: r.trace for a, r in runs.items()})


def rank_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total power-iteration score, the part held by sinks, and the deficit from one."""
    edges = read_edges(spark, data_dir)
    return analysis.rank_mass(power.pagerank(edges, ALPHA, EPS).ranks, edges)


def variant_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest score difference and top-ten agreement between the three power methods."""
    edges = read_edges(spark, data_dir)
    layout = pack_links(edges)
    runs = side_by_side(spark, _power_methods(edges, layout))
    layout.release()
    return analysis.variant_agreement({m: r.ranks for m, r in runs.items()})


def iteration_limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the converged top ten after 1, 2, 5 and 10 updates."""
    return analysis.iteration_limit_sensitivity(read_edges(spark, data_dir), (1, 2, 5, 10), ALPHA, EPS)


def walk_rounds_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the power top ten the walks find after 1, 5 and 40 rounds."""
    return analysis.walk_rounds_sensitivity(read_edges(spark, data_dir), (1, 5, 40), ALPHA, EPS, SEED)


def walk_vs_power_error_bound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed distance and a 3-sigma bound between walk estimates and normalised power ranks."""
    return analysis.walk_vs_power_error_bound(read_edges(spark, data_dir), (1, 5, 10, 40), ALPHA, EPS, SEED)


def watch_node_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank, position and degrees of every watched page."""
    return analysis.watch_node_report(read_edges(spark, data_dir), read_table(spark, data_dir, "watch_nodes"))


def rank_support_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which linking pages give each watched page its rank, and how much."""
    edges = read_edges(spark, data_dir)
    return neighbours.rank_support(edges, read_table(spark, data_dir, "watch_nodes"), power.pagerank(edges, ALPHA, EPS).ranks, ALPHA)


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages most related to each watched page: those that the same pages link to."""
    return neighbours.related_pages(read_edges(spark, data_dir), read_table(spark, data_dir, "watch_nodes"), 10)


def rank_crawled_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw HTML to ranks: every address that crawled pages have or link to."""
    return jobs.rank_crawled_pages(read_table(spark, data_dir, "pages"), output_folder(spark, "crawled-links"), ALPHA, EPS)


def export_adjacency_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph as one positional adjacency file with pages numbered from 0."""
    return jobs.export_adjacency(read_edges(spark, data_dir), output_folder(spark, "adjacency"))


# ------------------------------------------------------------------ exported scores

def _run_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_ranks").select("run", "id", "rank")


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported run's scores scaled to sum to one."""
    return rank_ops.normalize_scores(rank_ops.best_scores(_run_ranks(spark, data_dir)), by=["run"])


def sort_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each exported run's scores with their 1-based position, best first."""
    return rank_ops.sort_ranks(rank_ops.best_scores(_run_ranks(spark, data_dir)), group=["run"]).select(
        "run", "id", "rank", "position")


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best pages of each exported run."""
    best = rank_ops.top_k(rank_ops.best_scores(_run_ranks(spark, data_dir)), 10, group=["run"])
    return best.select("run", "position", "id", "rank")


def compare_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the baseline run's top ten land in the other exported runs."""
    return analysis.compare_rankings(_run_ranks(spark, data_dir), BASELINE_RUN, 10)


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change per page between the alpha 0.15 and 0.10 exports."""
    best = rank_ops.best_scores(_run_ranks(spark, data_dir))
    old = best.where(F.col("run") == BASELINE_RUN)
    new = best.where(F.col("run") == OTHER_RUN)
    return rank_ops.rank_delta(old, new)


def max_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest change between every ordered pair of exported runs."""
    table = _run_ranks(spark, data_dir)
    runs = sorted(r["run"] for r in table.select("run").distinct().collect())
    return rank_ops.run_pair_errors(rank_ops.best_scores(table), runs)


def lookup_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported scores of the watched pages."""
    watched = read_table(spark, data_dir, "watch_nodes").select("id")
    return rank_ops.lookup_nodes(_run_ranks(spark, data_dir), watched).select("run", "id", "rank").distinct()


def restrict_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported scores of pages that are sinks in today's graph."""
    sinks = graph.sink_nodes(read_edges(spark, data_dir))
    return rank_ops.restrict_ranks(_run_ranks(spark, data_dir), sinks).select("run", "id", "rank").distinct()


def _export_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run_ranks(spark, data_dir).where(F.col("rank").isNotNull()).distinct()


def write_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every run as headerless id,rank CSV, best first; returns the written lines.

    Rows without a score are written to a table of their own.
    """
    rows = _export_rows(spark, data_dir)
    _run_ranks(spark, data_dir).where(F.col("rank").isNull()).write.parquet(output_folder(spark, "write_ranks-quarantine"))
    write_ranks_csv(rows, output_folder(spark, "write_ranks"), group="run")
    order = [F.col("rank").desc(), F.col("id").asc(), F.col("rank").asc()]
    return rank_ops.number_rows(rows, order, ["run"]).select("run", "position", "id", "rank")


def write_ranks_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every run as headerless id;rank lines in id order; returns the written lines."""
    rows = _export_rows(spark, data_dir)
    write_ranks_by_id_csv(rows, output_folder(spark, "write_ranks_by_id"), group="run")
    order = [F.col("id").asc(), F.col("rank").desc()]
    return rank_ops.number_rows(rows, order, ["run"]).select("run", "position", "id", "rank")


def publish_run_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the exported runs into a published scores table keyed by run and page."""
    table = output_folder(spark, "published")
    rank_ops.publish_run_ranks(_run_ranks(spark, data_dir), table)
    return rank_ops.read_published(spark, table)


def pagerank_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """A power iteration that stops after five updates and is resumed from its saved state."""
    edges, state = read_edges(spark, data_dir), output_folder(spark, "resumed")
    saved = power.pagerank(edges, ALPHA, EPS, max_iter=5, state_path=state)
    run = power.pagerank(edges, ALPHA, EPS, state_path=state)
    return run.ranks.join(saved.ranks.select("id", F.col("rank").alias("saved_rank")), "id").select(
        "id", "saved_rank", "rank", F.lit(run.num_iterations).cast("int").alias("iterations"))


# ------------------------------------------------------------------ text files

def _lines(spark: SparkSession, data_dir: str, name: str = "graph_lines") -> DataFrame:
    return read_table(spark, data_dir, name).select("file", "pos", "line")


def _kept(spark: SparkSession, parsed: text.Parsed, name: str) -> DataFrame:
    """The typed rows of a parser, once its malformed lines are written to a table of their own."""
    parsed.write_quarantine(output_folder(spark, f"{name}-quarantine"))
    return parsed.rows


def read_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed edges of every edge-list file (malformed lines quarantined)."""
    return _kept(spark, text.parse_edge_list(_lines(spark, data_dir)), "read_edge_list").select("file", "src", "dst")


def edge_list_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, comment, valid and malformed line counts per edge-list file."""
    return text.edge_list_report(_lines(spark, data_dir))


def read_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows of every positional file, numbered by line."""
    return _kept(spark, text.parse_adjacency(_lines(spark, data_dir)), "read_adjacency")


def read_numbered_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows of every numbered file."""
    return _kept(spark, text.parse_numbered(_lines(spark, data_dir)), "read_numbered_adjacency")


def read_rank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed scores of every rank file, both written forms."""
    return _kept(spark, text.parse_rank_lines(_lines(spark, data_dir, "rank_lines")), "read_rank_files")


def rank_file_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best ids of each rank file."""
    scores = text.parse_rank_lines(_lines(spark, data_dir, "rank_lines")).rows
    best = scores.groupBy("file", "id").agg(F.max("rank").alias("rank"))
    return rank_ops.top_k(best, 10, group=["file"]).select("file", "position", "id", "rank")


def cross_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawl's positional and numbered files hold the same edges."""
    lines = _lines(spark, data_dir)
    pos = text.parse_adjacency(lines).rows.select(
        F.regexp_replace("file", r"\.graph-txt$", "").alias("crawl"), "src", F.explode("dsts").alias("dst"))
    num = text.parse_numbered(lines).rows.select(
        F.regexp_replace("file", r"\.numbered$", "").alias("crawl"), "src", F.explode("dsts").alias("dst"))
    files = lines.select("file").distinct()
    both = files.where(F.col("file").endswith(".graph-txt")).select(
        F.regexp_replace("file", r"\.graph-txt$", "").alias("crawl")).intersect(
        files.where(F.col("file").endswith(".numbered")).select(
            F.regexp_replace("file", r"\.numbered$", "").alias("crawl")))
    p = pos.groupBy("crawl", "src", "dst").agg(F.count(F.lit(1)).alias("p"))
    n = num.groupBy("crawl", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    joined = p.join(n, ["crawl", "src", "dst"], "full").select(
        "crawl", F.coalesce("p", F.lit(0)).alias("p"), F.coalesce("n", F.lit(0)).alias("n"))
    sums = joined.groupBy("crawl").agg(
        F.sum("p").alias("positional_edges"), F.sum("n").alias("numbered_edges"),
        F.sum(F.greatest(F.col("p") - F.col("n"), F.lit(0))).alias("only_positional"),
        F.sum(F.greatest(F.col("n") - F.col("p"), F.lit(0))).alias("only_numbered"))
    out = both.join(sums, "crawl", "left")
    return out.select("crawl", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                 ("positional_edges", "numbered_edges", "only_positional", "only_numbered")])


def rank_edge_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline job: rank each edge-list file and write id,rank best first."""
    return jobs.rank_edge_list_files(_lines(spark, data_dir), output_folder(spark, "ranked"), "power").rows


def rank_edge_list_files_deferred_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sink-deferral variant of the edge-list job."""
    return jobs.rank_edge_list_files(_lines(spark, data_dir), output_folder(spark, "ranked"), "deferred_sinks").rows


def rank_edge_list_files_folded_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source-folding variant of the edge-list job."""
    return jobs.rank_edge_list_files(_lines(spark, data_dir), output_folder(spark, "ranked"), "folded_sources").rows


def rank_numbered_files_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rank pass per numbered adjacency file with its declared node count."""
    return jobs.rank_numbered_files_single_pass(_lines(spark, data_dir), output_folder(spark, "onepass")).rows


def number_adjacency_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional adjacency files rewritten as numbered lines."""
    return jobs.number_adjacency_files(_lines(spark, data_dir), output_folder(spark, "numbered"), single_file=True).rows


def rank_positional_files_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each positional adjacency file and write id;rank in id order."""
    return jobs.rank_positional_files_by_id(_lines(spark, data_dir), output_folder(spark, "by_id")).rows


def sort_rank_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk rank files re-ordered best first."""
    return jobs.sort_rank_files(_lines(spark, data_dir, "rank_lines"), output_folder(spark, "sorted")).rows


# ------------------------------------------------------------------ configured runs and logs

def validate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each configured run with its normalised method and whether its parameters are valid."""
    return jobs.validate_runs(read_table(spark, data_dir, "runs"))


def run_configured_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execute every valid configured run on the link graph."""
    return jobs.run_configured_rankings(read_edges(spark, data_dir), read_table(spark, data_dir, "runs"),
                                        output_folder(spark, "runs"))


def log_convergence_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error per iteration of each logged run."""
    return logs.log_convergence_traces(read_table(spark, data_dir, "run_logs"))


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per logged run."""
    return logs.run_log_summary(read_table(spark, data_dir, "run_logs"))


def logged_damping_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-step error decay of each logged run."""
    return logs.logged_damping_check(read_table(spark, data_dir, "run_logs"))


# ------------------------------------------------------------------ streams

def _run_stream(start, spark: SparkSession, name: str):
    root = output_folder(spark, name)
    query = start(root, os.path.join(root, "_checkpoint"))
    query.awaitTermination()
    return root


def stream_edge_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge-list lines ingested as a stream into an edges table."""
    lines = ingest.table_stream(spark, data_dir, "graph_lines").where(F.col("file").endswith(text.EDGE_LIST_SUFFIX))
    root = _run_stream(lambda out, ck: ingest.stream_edge_list_ingest(lines, out, ck), spark, "edges_stream")
    return ingest.read_batches(spark, root, "edges", ingest.EDGES_SCHEMA).select("file", "pos", "src", "dst")


def stream_rank_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-file lines ingested as a stream into a scores table."""
    lines = ingest.table_stream(spark, data_dir, "rank_lines")
    root = _run_stream(lambda out, ck: ingest.stream_rank_file_ingest(lines, out, ck), spark, "scores_stream")
    return ingest.read_batches(spark, root, "scores", ingest.SCORES_SCHEMA).select("file", "pos", "id", "rank")


def stream_link_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out- and in-degrees kept current while links stream in."""
    links = ingest.table_stream(spark, data_dir, "web_links")
    root = _run_stream(lambda out, ck: ingest.stream_link_degrees(links, out, ck), spark, "degrees_stream")
    return ingest.latest_snapshot(spark, root).select("id", "out_degree", "in_degree")


def stream_page_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page ranks kept within one percent of their true values while links stream in."""
    links = ingest.table_stream(spark, data_dir, "web_links")
    root = _run_stream(lambda out, ck: rank_stream.stream_page_ranks(links, out, ck, ALPHA), spark, "ranks_stream")
    return rank_stream.current_ranks(spark, root, ALPHA)


def personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks of all pages as seen from the watch list, where alone the surfer restarts."""
    return power.personalized_pagerank(read_edges(spark, data_dir), read_table(spark, data_dir, "watch_nodes"), ALPHA, EPS).ranks


def stream_log_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convergence traces kept current while log lines stream in."""
    logs_ = ingest.table_stream(spark, data_dir, "run_logs")
    root = _run_stream(lambda out, ck: ingest.stream_log_traces(logs_, out, ck), spark, "traces_stream")
    return ingest.read_traces(spark, root)


# ====================================================================== reference SQL
# DuckDB statements of what the queries above return, over the same tables registered as views.
# The tests compare each query with its statement; iterative methods are stated as recursive CTEs
# run past convergence, keeping the first iteration whose largest change is below eps.

_EDGES = "edges AS (SELECT src, dst FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL)"
_NODES = "nodes AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges)"
_CNT = "cnt AS (SELECT count(*)::DOUBLE AS n FROM nodes)"
_DEG = "deg AS (SELECT src, count(*)::DOUBLE AS d FROM edges GROUP BY src)"
_DEGREES = ("degrees AS (SELECT n.id, (SELECT count(*) FROM edges e WHERE e.src = n.id) AS out_degree, "
            "(SELECT count(*) FROM edges e WHERE e.dst = n.id) AS in_degree FROM nodes n)")
_GRAPH = ", ".join([_EDGES, _NODES, _CNT, _DEG])
_MAX_STEPS = 200


def _power_ctes(alphas: str = "(0.15)") -> str:
    """Recursive power iteration for the alphas in ``alphas``; defines ``pr(a, id, rank, iterations)``."""
    return f"""params(a) AS (VALUES {alphas}),
it(a, i, id, rank) AS (
  SELECT p.a, 0, n.id, 1.0 / c.n FROM params p, nodes n, cnt c
  UNION ALL
  SELECT x.a, x.i + 1, x.id, x.a / c.n + (1 - x.a) * coalesce(s.inflow, 0.0)
  FROM it x CROSS JOIN cnt c LEFT JOIN (
    SELECT q.a, e.dst, sum(q.rank / deg.d) AS inflow
    FROM it q JOIN edges e ON e.src = q.id JOIN deg ON deg.src = q.id GROUP BY q.a, e.dst
  ) s ON s.a = x.a AND s.dst = x.id
  WHERE x.i < {_MAX_STEPS}),
err AS (SELECT y.a, y.i - 1 AS k, max(abs(y.rank - z.rank)) AS e
        FROM it y JOIN it z ON y.a = z.a AND y.id = z.id AND z.i = y.i - 1 GROUP BY y.a, y.i),
stop AS (SELECT a, min(k) + 1 AS i FROM err WHERE e < 1e-6 GROUP BY a),
pr AS (SELECT it.a, it.id, it.rank, stop.i AS iterations FROM it JOIN stop ON it.a = stop.a AND it.i = stop.i)"""


def _walk_ctes(rounds: int) -> str:
    """Recursive random walks (seed 42, alpha 0.15) for rounds 0 .. rounds-1; defines ``visits``."""
    draw = "('0x' || substr(md5('42:' || w.round || ':' || w.w || ':' || w.hop), {0}, 8))::BIGINT"
    return f"""wdeg AS (SELECT n.id, count(e.src) AS d FROM nodes n LEFT JOIN edges e ON e.src = n.id GROUP BY n.id),
slots AS (SELECT src, dst, row_number() OVER (PARTITION BY src ORDER BY dst) - 1 AS slot FROM edges),
walk(round, w, node, hop) AS (
  SELECT r.round, n.id, n.id, 0 FROM nodes n, range(0, {rounds}) r(round)
  UNION ALL
  SELECT w.round, w.w, s.dst, w.hop + 1
  FROM walk w JOIN wdeg ON wdeg.id = w.node
  JOIN slots s ON s.src = w.node AND s.slot = {draw.format(9)} % wdeg.d
  WHERE wdeg.d > 0 AND {draw.format(1)} >= 644245095),
visits AS (SELECT round::INT AS round, node AS id, count(*) AS visits FROM walk GROUP BY ALL),
freq AS (SELECT v.round, v.id, v.visits / sum(v.visits) OVER (PARTITION BY v.round) AS f FROM visits v),
est AS (SELECT round, id, avg(f) OVER (PARTITION BY id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rank
        FROM freq),
est_delta AS (SELECT round, id, rank,
              abs(rank - coalesce(lag(rank) OVER (PARTITION BY id ORDER BY round), 1.0 / (SELECT n FROM cnt))) AS delta
              FROM est)"""


VALID_EDGES_SQL = "SELECT src, dst FROM web_links WHERE src IS NOT NULL AND dst IS NOT NULL"
GRAPH_SIZE_SQL = f"WITH {_GRAPH} SELECT (SELECT count(*) FROM nodes)::BIGINT AS num_nodes, (SELECT count(*) FROM edges)::BIGINT AS num_edges"
NODE_SIDES_SQL = (f"WITH {_GRAPH} SELECT id, id IN (SELECT src FROM edges) AS has_out, "
                  "id IN (SELECT dst FROM edges) AS has_in FROM nodes")
OUT_DEGREES_SQL = f"WITH {_EDGES} SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src"
SINK_NODES_SQL = f"WITH {_EDGES} SELECT DISTINCT dst AS id FROM edges WHERE dst NOT IN (SELECT src FROM edges)"
SOURCE_NODES_SQL = f"WITH {_EDGES} SELECT DISTINCT src AS id FROM edges WHERE src NOT IN (SELECT dst FROM edges)"
CAPPED_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst FROM edges WHERE src < 1010000 AND dst < 1010000"
LINKED_DECLARED_IDS_SQL = f"WITH {_GRAPH} SELECT id FROM nodes WHERE id BETWEEN 0 AND 1009999"
ADJACENCY_ROWS_SQL = f"WITH {_EDGES} SELECT src, list_sort(list(dst)) AS dsts FROM edges GROUP BY src"
FLATTENED_ADJACENCY_SQL = f"WITH {_EDGES} SELECT src, dst FROM edges"
WATCHED_OUT_EDGES_SQL = f"WITH {_EDGES} SELECT src, dst FROM edges WHERE src IN (SELECT id FROM watch_nodes)"
GRAPH_PROFILE_SQL = f"""WITH {_GRAPH}, {_DEGREES}
SELECT (SELECT count(*) FROM nodes)::BIGINT AS nodes, (SELECT count(*) FROM edges)::BIGINT AS edges,
  (SELECT count(*) FROM web_links WHERE src IS NULL OR dst IS NULL)::BIGINT AS null_rows,
  (SELECT count(*) FROM degrees WHERE out_degree = 0)::BIGINT AS sinks,
  (SELECT count(*) FROM degrees WHERE in_degree = 0)::BIGINT AS sources,
  (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_loops,
  ((SELECT count(*) FROM edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges)))::BIGINT AS repeated_edges,
  (SELECT coalesce(max(out_degree), 0) FROM degrees)::BIGINT AS max_out_degree,
  (SELECT coalesce(max(in_degree), 0) FROM degrees)::BIGINT AS max_in_degree"""
DEGREE_COUNTS_SQL = f"""WITH {_GRAPH}, {_DEGREES}
SELECT 'out' AS direction, out_degree::BIGINT AS degree, count(*) AS nodes FROM degrees GROUP BY out_degree
UNION ALL SELECT 'in', in_degree::BIGINT, count(*) FROM degrees GROUP BY in_degree"""
START_RANKS_SQL = f"WITH {_GRAPH} SELECT id, 1.0 / n AS rank, 0.15 / n AS base FROM nodes, cnt"
FIRST_CONTRIBUTIONS_SQL = f"WITH {_GRAPH} SELECT e.src, e.dst, 0.85 * (1.0 / n) / d AS contribution FROM edges e JOIN deg ON deg.src = e.src, cnt"
FOLDED_BASE_SQL = f"""WITH {_GRAPH}, q AS (SELECT id FROM nodes WHERE id NOT IN (SELECT dst FROM edges))
SELECT z.id, 0.15 / n + 0.85 * coalesce((SELECT sum((0.15 / n) / d) FROM edges e JOIN deg ON deg.src = e.src
  WHERE e.dst = z.id AND e.src IN (SELECT id FROM q)), 0.0) AS base
FROM (SELECT DISTINCT dst AS id FROM edges) z, cnt"""
MERGED_START_RANKS_SQL = f"""WITH {_GRAPH}
SELECT DISTINCT src AS id, 1.0 / n AS rank FROM edges, cnt
UNION ALL SELECT DISTINCT dst, 0.15 / n FROM edges, cnt WHERE dst NOT IN (SELECT src FROM edges)"""
ONE_STEP_RANKS_SQL = f"""WITH {_GRAPH}
SELECT id, 0.15 / n + 0.85 * coalesce((SELECT sum((1.0 / n) / d) FROM edges e JOIN deg ON deg.src = e.src WHERE e.dst = nodes.id), 0.0) AS rank
FROM nodes, cnt"""
SINGLE_PASS_RANKS_SQL = f"""WITH {_GRAPH}, r AS (SELECT DISTINCT src AS id FROM edges)
SELECT id, (CASE WHEN id IN (SELECT id FROM r) THEN 0.15 / 10000000.0 ELSE 0.0 END)
  + 0.85 * coalesce((SELECT sum((1.0 / 10000000.0) / d) FROM edges e JOIN deg ON deg.src = e.src WHERE e.dst = nodes.id), 0.0) AS rank
FROM nodes"""
POWER_RANKS_SQL = f"WITH RECURSIVE {_GRAPH}, {_power_ctes()} SELECT id, rank FROM pr"
PERSONALISED_RANKS_SQL = f"""WITH RECURSIVE {_GRAPH},
seeds AS (SELECT DISTINCT id FROM watch_nodes WHERE id IN (SELECT id FROM nodes)),
jump AS (SELECT id, CASE WHEN id IN (SELECT id FROM seeds) THEN 1.0 / (SELECT count(*) FROM seeds) ELSE 0.0 END AS t FROM nodes),
pit(i, id, rank) AS (
  SELECT 0, id, t::DOUBLE FROM jump
  UNION ALL
  SELECT x.i + 1, x.id, 0.15 * j.t + 0.85 * coalesce(s.inflow, 0.0)
  FROM pit x JOIN jump j ON j.id = x.id LEFT JOIN (
    SELECT e.dst, sum(q.rank / deg.d) AS inflow FROM pit q JOIN edges e ON e.src = q.id JOIN deg ON deg.src = q.id GROUP BY e.dst
  ) s ON s.dst = x.id WHERE x.i < {_MAX_STEPS}),
perr AS (SELECT y.i, max(abs(y.rank - z.rank)) AS e FROM pit y JOIN pit z ON y.id = z.id AND z.i = y.i - 1 GROUP BY y.i)
SELECT id, rank FROM pit WHERE i = (SELECT min(i) FROM perr WHERE e < 1e-6)"""
TOP_TEN_POWER_SQL = (f"WITH RECURSIVE {_GRAPH}, {_power_ctes()} SELECT (row_number() OVER (ORDER BY rank DESC, id))::INT AS position, "
                     "id, rank FROM pr ORDER BY rank DESC, id LIMIT 10")
POWER_POSITIONS_SQL = (f"WITH RECURSIVE {_GRAPH}, {_power_ctes()} SELECT id, rank, "
                       "row_number() OVER (ORDER BY rank DESC, id) AS position FROM pr")
NORMALISED_POWER_SQL = f"WITH RECURSIVE {_GRAPH}, {_power_ctes()} SELECT id, rank / sum(rank) OVER () AS rank FROM pr"
POWER_MASS_SQL = (f"WITH RECURSIVE {_GRAPH}, {_power_ctes()} SELECT sum(rank) AS total, "
                  "coalesce(sum(rank) FILTER (WHERE id NOT IN (SELECT src FROM edges)), 0.0) AS sink_mass, 1 - sum(rank) AS deficit FROM pr")
CAPPED_POWER_SQL = POWER_RANKS_SQL.replace(
    "WHERE src IS NOT NULL AND dst IS NOT NULL)", "WHERE src IS NOT NULL AND dst IS NOT NULL AND src < 1010000 AND dst < 1010000)", 1)
ALPHA_SWEEP_SQL = (f"WITH RECURSIVE {_GRAPH}, {_power_ctes('(0.10), (0.15), (0.50)')} "
                   "SELECT a::DOUBLE AS alpha, id, rank, iterations::INT AS iterations FROM pr")
WATCHED_NODES_SQL = f"""WITH RECURSIVE {_GRAPH}, {_power_ctes()},
pos AS (SELECT id, rank, row_number() OVER (ORDER BY rank DESC, id) AS position FROM pr)
SELECT w.id, pos.rank, pos.position,
  (SELECT count(*) FROM edges WHERE src = w.id) AS out_degree, (SELECT count(*) FROM edges WHERE dst = w.id) AS in_degree
FROM (SELECT DISTINCT id FROM watch_nodes) w LEFT JOIN pos ON pos.id = w.id"""
RANK_SUPPORT_SQL = f"""WITH RECURSIVE {_GRAPH}, {_power_ctes()},
sup AS (SELECT e.dst AS id, e.src AS source, count(*) AS links, 0.85 * any_value(pr.rank) * count(*) / any_value(deg.d) AS support
  FROM edges e JOIN pr ON pr.id = e.src JOIN deg ON deg.src = e.src WHERE e.dst IN (SELECT id FROM watch_nodes) GROUP BY e.dst, e.src)
SELECT id, source, links, support, support / sum(support) OVER (PARTITION BY id) AS share FROM sup"""
RELATED_PAGES_SQL = """WITH l AS (SELECT DISTINCT src, dst FROM web_links WHERE src <> dst),
n AS (SELECT dst, count(*) AS n FROM l GROUP BY dst),
c AS (SELECT a.dst AS id, b.dst AS related_id, count(*) AS common FROM l a JOIN l b ON a.src = b.src AND a.dst <> b.dst
  WHERE a.dst IN (SELECT id FROM watch_nodes) GROUP BY a.dst, b.dst),
s AS (SELECT c.*, common / (x.n + y.n - common) AS similarity FROM c JOIN n x ON x.dst = id JOIN n y ON y.dst = related_id)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, related_id))::INT AS position, related_id, common, similarity
FROM s QUALIFY position <= 10"""
ADJACENCY_FILE_LINES_SQL = f"""WITH {_EDGES}, {_NODES}, num AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS number FROM nodes),
t AS (SELECT e.src, string_agg(d.number::VARCHAR, ' ' ORDER BY d.number) AS line FROM edges e JOIN num d ON d.id = e.dst GROUP BY e.src)
SELECT number, id, coalesce(line, '') AS line FROM num LEFT JOIN t ON t.src = num.id"""
WALK_VISITS_SQL = f"WITH RECURSIVE {_GRAPH}, {_walk_ctes(3)} SELECT round, id, visits FROM visits"
RUNNING_WALK_ESTIMATE_SQL = f"WITH RECURSIVE {_GRAPH}, {_walk_ctes(5)} SELECT round::INT AS round, id, rank, delta FROM est_delta"
QUICK_WALK_TOP_SQL = (f"WITH RECURSIVE {_GRAPH}, {_walk_ctes(1)} SELECT (row_number() OVER (ORDER BY f DESC, id))::INT AS position, "
                      "id, f AS rank FROM freq ORDER BY f DESC, id LIMIT 10")

_BEST = "best AS (SELECT run, id, max(rank) AS rank FROM run_ranks WHERE rank IS NOT NULL GROUP BY run, id)"
RUN_SHARES_SQL = f"WITH {_BEST} SELECT run, id, rank / sum(rank) OVER (PARTITION BY run) AS rank FROM best"
RUN_POSITIONS_SQL = f"WITH {_BEST} SELECT run, id, rank, row_number() OVER (PARTITION BY run ORDER BY rank DESC, id) AS position FROM best"
RUN_TOP_TEN_SQL = (f"WITH {_BEST} SELECT * FROM (SELECT run, (row_number() OVER (PARTITION BY run ORDER BY rank DESC, id))::INT AS position, "
                   "id, rank FROM best) WHERE position <= 10")
RUN_DELTA_SQL = f"""WITH {_BEST}, o AS (SELECT id, rank FROM best WHERE run = 'snap-2026-02-power-a0.15'),
n AS (SELECT id, rank FROM best WHERE run = 'snap-2026-02-power-a0.10')
SELECT coalesce(o.id, n.id) AS id, abs(coalesce(n.rank, 0.0) - coalesce(o.rank, 0.0)) AS delta FROM o FULL JOIN n ON o.id = n.id"""
RUN_PAIR_ERRORS_SQL = f"""WITH {_BEST}, runs AS (SELECT DISTINCT run FROM run_ranks)
SELECT a.run AS old_run, b.run AS new_run, coalesce((
  SELECT max(abs(coalesce(y.rank, 0.0) - coalesce(x.rank, 0.0)))
  FROM (SELECT id, rank FROM best WHERE run = a.run) x FULL JOIN (SELECT id, rank FROM best WHERE run = b.run) y ON x.id = y.id), 0.0) AS error
FROM runs a, runs b WHERE a.run <> b.run"""
WATCHED_SCORES_SQL = "SELECT DISTINCT run, id, rank FROM run_ranks WHERE id IN (SELECT id FROM watch_nodes)"
SINK_SCORES_SQL = f"WITH {_EDGES} SELECT DISTINCT run, id, rank FROM run_ranks WHERE id IN (SELECT dst FROM edges) AND id NOT IN (SELECT src FROM edges)"
BASELINE_TOP_SHIFTS_SQL = f"""WITH {_BEST}, pos AS (SELECT run, id, row_number() OVER (PARTITION BY run ORDER BY rank DESC, id) AS position FROM best),
b AS (SELECT id, position AS baseline_position FROM pos WHERE run = 'snap-2026-02-power-a0.15' AND position <= 10),
others AS (SELECT DISTINCT run FROM run_ranks WHERE run <> 'snap-2026-02-power-a0.15')
SELECT b.id, b.baseline_position, others.run, pos.position, pos.position - b.baseline_position AS shift
FROM b CROSS JOIN others LEFT JOIN pos ON pos.run = others.run AND pos.id = b.id"""
_EXPORT = "ex AS (SELECT DISTINCT run, id, rank FROM run_ranks WHERE rank IS NOT NULL)"
EXPORTED_BEST_FIRST_SQL = f"WITH {_EXPORT} SELECT run, row_number() OVER (PARTITION BY run ORDER BY rank DESC, id, rank) AS position, id, rank FROM ex"
EXPORTED_BY_ID_SQL = f"WITH {_EXPORT} SELECT run, row_number() OVER (PARTITION BY run ORDER BY id, rank DESC) AS position, id, rank FROM ex"
PUBLISHED_SCORES_SQL = f"WITH {_BEST} SELECT run, id, rank FROM best"

_LOG_ENTRIES = r"""lines AS (SELECT DISTINCT run, line FROM run_logs),
ent AS (
  SELECT run, 'plain' AS style, regexp_extract(line, '^Iteration ([0-9]+) with error (.*)$', 1)::INT AS k,
         regexp_extract(line, '^Iteration ([0-9]+) with error (.*)$', 2)::DOUBLE AS e FROM lines
  WHERE regexp_matches(line, '^Iteration [0-9]+ with error -?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
  UNION ALL
  SELECT run, 'end', regexp_extract(line, '^End Iteration ([0-9]+) with error (.*)$', 1)::INT,
         regexp_extract(line, '^End Iteration ([0-9]+) with error (.*)$', 2)::DOUBLE FROM lines
  WHERE regexp_matches(line, '^End Iteration [0-9]+ with error -?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')),
marked AS (SELECT DISTINCT run FROM ent WHERE style = 'plain' AND k = 0 AND e = 1.0),
trace AS (
  SELECT run, (CASE WHEN style = 'end' THEN k WHEN run IN (SELECT run FROM marked) THEN k - 1 ELSE k END)::INT AS iteration, max(e) AS error
  FROM ent WHERE NOT (style = 'plain' AND k = 0 AND e = 1.0 AND run IN (SELECT run FROM marked)) GROUP BY ALL)"""
LOGGED_TRACES_SQL = f"WITH {_LOG_ENTRIES} SELECT run, iteration, error FROM trace"
LOGGED_DECAY_SQL = f"""WITH {_LOG_ENTRIES},
r AS (SELECT t.run, t.error / p.error AS ratio FROM trace t JOIN trace p ON p.run = t.run AND p.iteration = t.iteration - 1
      WHERE t.error > 0 AND p.error > 0)
SELECT run, exp(avg(ln(ratio))) AS decay, count(*)::INT AS steps FROM r GROUP BY run"""
RUN_CHECKS_SQL = """SELECT run, lower(trim(method)) AS method, reason IS NULL AS valid, reason FROM (
  SELECT run, method, CASE
    WHEN lower(trim(method)) NOT IN ('power', 'deferred_sinks', 'folded_sources', 'monte_carlo', 'single_pass') THEN 'unknown method'
    WHEN NOT ((alpha > 0 AND alpha <= 1) OR (alpha = 0 AND lower(trim(method)) = 'power' AND max_iter IS NOT NULL)) THEN 'alpha must be in (0, 1], or 0 for power with max_iter'
    WHEN eps IS NULL OR eps < 0 THEN 'eps must be >= 0'
    WHEN max_iter IS NOT NULL AND max_iter < 1 THEN 'max_iter must be null or >= 1'
    WHEN lower(trim(method)) = 'monte_carlo' AND seed IS NULL THEN 'monte_carlo needs a seed'
    WHEN lower(trim(method)) = 'single_pass' AND (num_nodes IS NULL OR num_nodes < 1) THEN 'single_pass needs num_nodes >= 1'
  END AS reason FROM runs)"""

_CLEAN = r"regexp_replace(regexp_replace(line, '^ +', ''), ' *\r? *$', '')"
_EDGE_KINDS = f"""ll AS (SELECT DISTINCT file, pos, line, {_CLEAN} AS t FROM graph_lines WHERE file LIKE '%-links.txt'),
kinds AS (SELECT file, pos, t, CASE WHEN t = '' THEN 'blank' WHEN t LIKE '#%' THEN 'comment'
  WHEN regexp_matches(split_part(t, chr(9), 1), '^[0-9]+$') AND regexp_matches(split_part(t, chr(9), 2), '^[0-9]+$')
   AND strpos(t, chr(9)) > 0 AND TRY_CAST(split_part(t, chr(9), 1) AS BIGINT) IS NOT NULL
   AND TRY_CAST(split_part(t, chr(9), 2) AS BIGINT) IS NOT NULL THEN 'valid' ELSE 'malformed' END AS kind FROM ll)"""
EDGE_LIST_EDGES_SQL = (f"WITH {_EDGE_KINDS} SELECT file, split_part(t, chr(9), 1)::BIGINT AS src, "
                       "split_part(t, chr(9), 2)::BIGINT AS dst FROM kinds WHERE kind = 'valid'")
EDGE_LIST_LINE_KINDS_SQL = f"""WITH {_EDGE_KINDS} SELECT file, count(*) AS lines, count(*) FILTER (WHERE kind = 'blank') AS blank,
  count(*) FILTER (WHERE kind = 'comment') AS comments, count(*) FILTER (WHERE kind = 'valid') AS valid,
  count(*) FILTER (WHERE kind = 'malformed') AS malformed FROM kinds GROUP BY file"""
STREAMED_EDGES_SQL = (f"WITH {_EDGE_KINDS} SELECT file, pos, split_part(t, chr(9), 1)::BIGINT AS src, "
                      "split_part(t, chr(9), 2)::BIGINT AS dst FROM kinds WHERE kind = 'valid'")
_RANK_PARSE = f"""rl AS (SELECT DISTINCT file, pos, {_CLEAN} AS t FROM rank_lines),
sp AS (SELECT file, pos, t, CASE WHEN regexp_matches(file, '(^|/)random-') THEN ';' ELSE ',' END AS sep FROM rl WHERE t <> ''),
parsed AS (SELECT file, pos, TRY_CAST(split_part(t, sep, 1) AS BIGINT) AS id, TRY_CAST(split_part(t, sep, 2) AS DOUBLE) AS rank
  FROM sp WHERE len(string_split(t, sep)) = 2 AND regexp_matches(split_part(t, sep, 1), '^-?[0-9]+$')
  AND regexp_matches(split_part(t, sep, 2), '^-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))"""
RANK_FILE_SCORES_SQL = f"WITH {_RANK_PARSE} SELECT file, pos, id, rank FROM parsed WHERE id IS NOT NULL AND rank IS NOT NULL"
RANK_FILE_TOP_TEN_SQL = f"""WITH {_RANK_PARSE}, b AS (SELECT file, id, max(rank) AS rank FROM parsed WHERE id IS NOT NULL AND rank IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT file, (row_number() OVER (PARTITION BY file ORDER BY rank DESC, id))::INT AS position, id, rank FROM b) WHERE position <= 10"""
SORTED_WALK_FILES_SQL = f"""WITH {_RANK_PARSE}, d AS (SELECT DISTINCT file, id, rank FROM parsed
  WHERE id IS NOT NULL AND rank IS NOT NULL AND regexp_matches(file, '(^|/)random-'))
SELECT file, row_number() OVER (PARTITION BY file ORDER BY rank DESC, id, rank) AS position, id, rank FROM d"""
_NUMBERED = f"""nl AS (SELECT DISTINCT file, pos, line, {_CLEAN} AS t FROM graph_lines WHERE file LIKE '%.numbered'),
np AS (SELECT file, pos, TRY_CAST(split_part(t, '.', 1) AS BIGINT) AS src,
  CASE WHEN trim(substr(t, strpos(t, '.') + 1)) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(ltrim(substr(t, strpos(t, '.') + 1), ' '), ' +') END AS toks,
  strpos(t, '.') > 0 AND regexp_matches(split_part(t, '.', 1), '^-?[0-9]+$') AS shape FROM nl),
nok AS (SELECT * FROM np WHERE shape AND src IS NOT NULL
  AND len(list_filter(toks, lambda x: NOT regexp_matches(x, '^-?[0-9]+$') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0)"""
NUMBERED_ADJACENCY_SQL = f"WITH {_NUMBERED} SELECT file, src, list_transform(toks, lambda x: x::BIGINT) AS dsts FROM nok WHERE src <> -1"
_POSITIONAL = f"""pl AS (SELECT DISTINCT file, pos, line FROM graph_lines WHERE file LIKE '%.graph-txt'),
pn AS (SELECT file, pos, line, {_CLEAN.replace('line', 'line')} AS t, row_number() OVER (PARTITION BY file ORDER BY pos) - 2 AS k FROM pl),
pp AS (SELECT file, pos, k, t, CASE WHEN t = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(t, ' +') END AS toks FROM pn WHERE k >= 0),
pok AS (SELECT * FROM pp WHERE t <> '' AND len(list_filter(toks, lambda x: NOT regexp_matches(x, '^-?[0-9]+$') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0)"""
POSITIONAL_ADJACENCY_SQL = f"WITH {_POSITIONAL} SELECT file, k::BIGINT AS src, list_transform(toks, lambda x: x::BIGINT) AS dsts FROM pok"
NUMBERED_FROM_POSITIONAL_SQL = f"""WITH {_POSITIONAL}, hd AS (SELECT file, t FROM pn WHERE k = -1)
SELECT file, -1::BIGINT AS id, '-1.' || t AS line FROM hd
UNION ALL SELECT file, k::BIGINT, k || '.' || array_to_string(list_transform(toks, lambda x: (x::BIGINT)::VARCHAR), ' ') FROM pok"""
CRAWL_EDGE_AGREEMENT_SQL = f"""WITH {_POSITIONAL}, {_NUMBERED},
pe AS (SELECT regexp_replace(file, '\\.graph-txt$', '') AS crawl, k AS src, unnest(list_transform(toks, lambda x: x::BIGINT)) AS dst FROM pok),
ne AS (SELECT regexp_replace(file, '\\.numbered$', '') AS crawl, src, unnest(list_transform(toks, lambda x: x::BIGINT)) AS dst FROM nok WHERE src <> -1),
pc AS (SELECT crawl, src, dst, count(*) AS p FROM pe GROUP BY ALL), nc AS (SELECT crawl, src, dst, count(*) AS n FROM ne GROUP BY ALL),
j AS (SELECT coalesce(pc.crawl, nc.crawl) AS crawl, coalesce(p, 0) AS p, coalesce(n, 0) AS n FROM pc FULL JOIN nc
      ON pc.crawl = nc.crawl AND pc.src = nc.src AND pc.dst = nc.dst),
both_ AS (SELECT regexp_replace(file, '\\.graph-txt$', '') AS crawl FROM graph_lines WHERE file LIKE '%.graph-txt'
          INTERSECT SELECT regexp_replace(file, '\\.numbered$', '') FROM graph_lines WHERE file LIKE '%.numbered')
SELECT b.crawl, coalesce(sum(p), 0)::BIGINT AS positional_edges, coalesce(sum(n), 0)::BIGINT AS numbered_edges,
  coalesce(sum(greatest(p - n, 0)), 0)::BIGINT AS only_positional, coalesce(sum(greatest(n - p, 0)), 0)::BIGINT AS only_numbered
FROM both_ b LEFT JOIN j ON j.crawl = b.crawl GROUP BY b.crawl"""
STREAMED_DEGREES_SQL = f"""WITH {_GRAPH}, {_DEGREES} SELECT id, out_degree::BIGINT AS out_degree, in_degree::BIGINT AS in_degree FROM degrees"""
LOGGED_RUN_SUMMARY_SQL = f"""WITH {_LOG_ENTRIES},
tr AS (SELECT run, count(*)::INT AS iterations, arg_max(error, iteration) AS final_error FROM trace GROUP BY run),
ln AS (SELECT run, bool_or(starts_with(line, 'ERROR')) AS failed,
  max(CASE WHEN regexp_matches(line, '^wall time -?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?s$')
      THEN regexp_extract(line, '^wall time (.*)s$', 1)::DOUBLE END) AS wall_seconds,
  max(CASE WHEN regexp_matches(line, '^Total nodes: [0-9]+$') THEN regexp_extract(line, '^Total nodes: ([0-9]+)$', 1)::BIGINT END) AS total_nodes,
  min(logged_at) AS first_at, max(logged_at) AS last_at FROM run_logs GROUP BY run)
SELECT ln.run, coalesce(tr.iterations, 0)::INT AS iterations, tr.final_error,
  coalesce(tr.final_error < 1e-6, false) AS converged, ln.failed, wall_seconds, total_nodes, first_at, last_at
FROM ln LEFT JOIN tr USING (run)"""


def _restricted_power_ctes(node_set: str, edge_set: str, base: str) -> str:
    """Power iteration over the nodes of ``node_set`` along ``edge_set`` with per-node ``base``.

    Defines ``rit(i, id, rank)``, ``rstop(i)`` and ``rfinal(id, rank)``; ``base`` is a table
    ``(id, base)``. Degrees count every edge row.
    """
    return f"""rit(i, id, rank) AS (
  SELECT 0, v.id, 1.0 / c.n FROM {node_set} v, cnt c
  UNION ALL
  SELECT x.i + 1, x.id, b.base + 0.85 * coalesce(s.inflow, 0.0)
  FROM rit x JOIN {base} b ON b.id = x.id LEFT JOIN (
    SELECT e.dst, sum(q.rank / deg.d) AS inflow FROM rit q JOIN {edge_set} e ON e.src = q.id
    JOIN deg ON deg.src = q.id GROUP BY e.dst) s ON s.dst = x.id
  WHERE x.i < {_MAX_STEPS}),
rerr AS (SELECT y.i - 1 AS k, max(abs(y.rank - z.rank)) AS e FROM rit y JOIN rit z ON y.id = z.id AND z.i = y.i - 1 GROUP BY y.i),
rstop AS (SELECT min(k) + 1 AS i FROM rerr WHERE e < 1e-6),
rfinal AS (SELECT id, rank FROM rit WHERE i = (SELECT i FROM rstop))"""


DEFERRED_SINK_RANKS_SQL = f"""WITH RECURSIVE {_GRAPH},
linking AS (SELECT DISTINCT src AS id FROM edges),
inner_edges AS (SELECT src, dst FROM edges WHERE dst IN (SELECT id FROM linking)),
flat_base AS (SELECT id, 0.15 / n AS base FROM linking, cnt),
{_restricted_power_ctes('linking', 'inner_edges', 'flat_base')},
sinks AS (SELECT DISTINCT dst AS id FROM edges WHERE dst NOT IN (SELECT id FROM linking))
SELECT id, rank FROM rfinal
UNION ALL
SELECT t.id, 0.15 / n + 0.85 * coalesce((SELECT sum(f.rank / deg.d) FROM edges e JOIN rfinal f ON f.id = e.src
  JOIN deg ON deg.src = e.src WHERE e.dst = t.id), 0.0) FROM sinks t, cnt"""
FOLDED_SOURCE_RANKS_SQL = f"""WITH RECURSIVE {_GRAPH},
receiving AS (SELECT DISTINCT dst AS id FROM edges),
held AS (SELECT id FROM nodes WHERE id NOT IN (SELECT id FROM receiving)),
folded AS (SELECT z.id, 0.15 / n + 0.85 * coalesce((SELECT sum((0.15 / n) / d) FROM edges e JOIN deg ON deg.src = e.src
  WHERE e.dst = z.id AND e.src IN (SELECT id FROM held)), 0.0) AS base FROM receiving z, cnt),
inner_edges AS (SELECT src, dst FROM edges WHERE src IN (SELECT id FROM receiving)),
{_restricted_power_ctes('receiving', 'inner_edges', 'folded')}
SELECT id, rank FROM rfinal UNION ALL SELECT id, 0.15 / n FROM held, cnt"""
_WALK_STOP = """wstop AS (SELECT coalesce(min(round) FILTER (WHERE err < 1e-6), 39) AS r FROM
  (SELECT round, max(delta) AS err FROM est_delta GROUP BY round))"""
MONTE_CARLO_RANKS_SQL = f"""WITH RECURSIVE {_GRAPH}, {_walk_ctes(40)}, {_WALK_STOP}
SELECT id, rank FROM est_delta WHERE round = (SELECT r FROM wstop)"""
METHOD_TRACES_SQL = f"""WITH RECURSIVE {_GRAPH}, {_power_ctes()},
linking AS (SELECT DISTINCT src AS id FROM edges),
inner_edges AS (SELECT src, dst FROM edges WHERE dst IN (SELECT id FROM linking)),
flat_base AS (SELECT id, 0.15 / n AS base FROM linking, cnt),
{_restricted_power_ctes('linking', 'inner_edges', 'flat_base')},
receiving AS (SELECT DISTINCT dst AS id FROM edges),
held AS (SELECT id FROM nodes WHERE id NOT IN (SELECT id FROM receiving)),
folded AS (SELECT z.id, 0.15 / n + 0.85 * coalesce((SELECT sum((0.15 / n) / d) FROM edges e JOIN deg ON deg.src = e.src
  WHERE e.dst = z.id AND e.src IN (SELECT id FROM held)), 0.0) AS base FROM receiving z, cnt),
inner_edges2 AS (SELECT src, dst FROM edges WHERE src IN (SELECT id FROM receiving)),
{_restricted_power_ctes('receiving', 'inner_edges2', 'folded').replace('rit', 'fit').replace('rerr', 'ferr').replace('rstop', 'fstop').replace('rfinal', 'ffinal')},
{_walk_ctes(40)}, {_WALK_STOP}
SELECT 'power' AS method, k::INT AS iteration, e AS error FROM err WHERE k < (SELECT i FROM stop)
UNION ALL SELECT 'deferred_sinks', k::INT, e FROM rerr WHERE k < (SELECT i FROM rstop)
UNION ALL SELECT 'folded_sources', k::INT, e FROM ferr WHERE k < (SELECT i FROM fstop)
UNION ALL SELECT 'monte_carlo', round::INT, max(delta) FROM est_delta WHERE round <= (SELECT r FROM wstop) GROUP BY round"""

_SWEEP = f"{_GRAPH}, {_power_ctes('(0.10), (0.15), (0.50)')}"
ALPHA_ERROR_CURVES_SQL = f"""WITH RECURSIVE {_SWEEP},
tr AS (SELECT err.a, err.k, err.e FROM err JOIN stop ON stop.a = err.a WHERE err.k < stop.i)
SELECT k::INT AS iteration, max(e) FILTER (WHERE a = 0.10) AS error_a010, max(e) FILTER (WHERE a = 0.15) AS error_a015,
  max(e) FILTER (WHERE a = 0.50) AS error_a050 FROM tr GROUP BY k"""
ALPHA_TOP_SHIFTS_SQL = f"""WITH RECURSIVE {_SWEEP},
pos AS (SELECT a, id, row_number() OVER (PARTITION BY a ORDER BY rank DESC, id) AS position FROM pr),
b AS (SELECT id, position AS bp FROM pos WHERE a = 0.15 AND position <= 10)
SELECT b.id, p.a::DOUBLE AS alpha, b.bp::INT AS baseline_position, p.position, p.position - b.bp AS shift
FROM b JOIN pos p ON p.id = b.id AND p.a <> 0.15"""
CUTOFF_POSITIONS_SQL = f"""WITH RECURSIVE {_GRAPH}, {_power_ctes()},
b AS (SELECT id, row_number() OVER (ORDER BY rank DESC, id) AS bp FROM pr),
lim AS (SELECT m.m, it.id, row_number() OVER (PARTITION BY m.m ORDER BY it.rank DESC, it.id) AS position
        FROM (VALUES (1), (2), (5), (10)) m(m), it, stop WHERE it.i = least(m.m, stop.i))
SELECT lim.m::INT AS max_iter, b.id, b.bp::INT AS baseline_position, lim.position FROM b JOIN lim ON lim.id = b.id WHERE b.bp <= 10"""


def _file_power_ctes(edge_cte: str) -> str:
    """Power iteration of every file's graph; ``edge_cte`` defines ``fe(file, src, dst)``; gives ``gfinal``."""
    return f"""{edge_cte},
fn AS (SELECT file, src AS id FROM fe UNION SELECT file, dst FROM fe),
fc AS (SELECT file, count(*)::DOUBLE AS n FROM fn GROUP BY file),
fd AS (SELECT file, src, count(*)::DOUBLE AS d FROM fe GROUP BY file, src),
git(file, i, id, rank) AS (
  SELECT fn.file, 0, fn.id, 1.0 / fc.n FROM fn JOIN fc ON fc.file = fn.file
  UNION ALL
  SELECT x.file, x.i + 1, x.id, 0.15 / fc.n + 0.85 * coalesce(s.inflow, 0.0)
  FROM git x JOIN fc ON fc.file = x.file LEFT JOIN (
    SELECT q.file, e.dst, sum(q.rank / fd.d) AS inflow FROM git q JOIN fe e ON e.file = q.file AND e.src = q.id
    JOIN fd ON fd.file = q.file AND fd.src = q.id GROUP BY q.file, e.dst) s ON s.file = x.file AND s.dst = x.id
  WHERE x.i < {_MAX_STEPS}),
gerr AS (SELECT y.file, y.i - 1 AS k, max(abs(y.rank - z.rank)) AS e FROM git y JOIN git z
         ON y.file = z.file AND y.id = z.id AND z.i = y.i - 1 GROUP BY y.file, y.i),
gstop AS (SELECT file, min(k) + 1 AS i FROM gerr WHERE e < 1e-6 GROUP BY file),
gfinal AS (SELECT git.file, git.id, git.rank FROM git JOIN gstop ON gstop.file = git.file AND gstop.i = git.i)"""


EDGE_FILE_RANKS_SQL = f"""WITH RECURSIVE {_EDGE_KINDS},
{_file_power_ctes("fe AS (SELECT file, split_part(t, chr(9), 1)::BIGINT AS src, split_part(t, chr(9), 2)::BIGINT AS dst FROM kinds WHERE kind = 'valid')")}
SELECT file, id, rank, row_number() OVER (PARTITION BY file ORDER BY rank DESC, id) AS position FROM gfinal"""
POSITIONAL_FILE_RANKS_SQL = f"""WITH RECURSIVE {_POSITIONAL},
{_file_power_ctes("fe AS (SELECT file, k::BIGINT AS src, unnest(list_transform(toks, lambda x: x::BIGINT)) AS dst FROM pok)")}
SELECT file, id, rank FROM gfinal"""
NUMBERED_FILE_ONE_PASS_SQL = f"""WITH {_NUMBERED},
hdr AS (SELECT file, (toks[1])::DOUBLE AS dn FROM nok WHERE src = -1),
adj AS (SELECT file, src, list_transform(toks, lambda x: x::BIGINT) AS dsts FROM nok WHERE src <> -1),
ne AS (SELECT file, src, unnest(dsts) AS dst FROM adj),
od AS (SELECT file, src, count(*) AS d FROM ne GROUP BY ALL),
ids AS (SELECT file, src AS id FROM adj UNION SELECT file, dst FROM ne),
infl AS (SELECT ne.file, ne.dst AS id, sum(0.85 * (1.0 / hdr.dn) / od.d) AS s FROM ne JOIN od ON od.file = ne.file AND od.src = ne.src
         JOIN hdr ON hdr.file = ne.file GROUP BY ALL),
sc AS (SELECT ids.file, ids.id, (CASE WHEN ids.id IN (SELECT src FROM adj a WHERE a.file = ids.file) THEN 0.15 / hdr.dn ELSE 0.0 END)
         + coalesce(infl.s, 0.0) AS rank FROM ids JOIN hdr ON hdr.file = ids.file LEFT JOIN infl ON infl.file = ids.file AND infl.id = ids.id)
SELECT file, id, rank, row_number() OVER (PARTITION BY file ORDER BY rank DESC, id) AS position FROM sc"""

# Ranks of every method side by side: power (pr), sink deferral (dfin), source folding (ffin),
# random walks (est_delta up to wstop) and the single pass (sp).
_ALL_METHODS = f"""{_GRAPH}, {_power_ctes()},
linking AS (SELECT DISTINCT src AS id FROM edges),
inner_edges AS (SELECT src, dst FROM edges WHERE dst IN (SELECT id FROM linking)),
flat_base AS (SELECT id, 0.15 / n AS base FROM linking, cnt),
{_restricted_power_ctes('linking', 'inner_edges', 'flat_base')},
dsinks AS (SELECT DISTINCT dst AS id FROM edges WHERE dst NOT IN (SELECT id FROM linking)),
dfin AS (SELECT id, rank FROM rfinal UNION ALL
  SELECT t.id, 0.15 / n + 0.85 * coalesce((SELECT sum(f.rank / deg.d) FROM edges e JOIN rfinal f ON f.id = e.src
    JOIN deg ON deg.src = e.src WHERE e.dst = t.id), 0.0) FROM dsinks t, cnt),
receiving AS (SELECT DISTINCT dst AS id FROM edges),
held AS (SELECT id FROM nodes WHERE id NOT IN (SELECT id FROM receiving)),
folded AS (SELECT z.id, 0.15 / n + 0.85 * coalesce((SELECT sum((0.15 / n) / d) FROM edges e JOIN deg ON deg.src = e.src
  WHERE e.dst = z.id AND e.src IN (SELECT id FROM held)), 0.0) AS base FROM receiving z, cnt),
inner_edges2 AS (SELECT src, dst FROM edges WHERE src IN (SELECT id FROM receiving)),
{_restricted_power_ctes('receiving', 'inner_edges2', 'folded').replace('rit', 'fit').replace('rerr', 'ferr').replace('rstop', 'fstop').replace('rfinal', 'ffinal')},
ffin AS (SELECT id, rank FROM ffinal UNION ALL SELECT id, 0.15 / n FROM held, cnt),
{_walk_ctes(40)},
wround AS (SELECT round, max(delta) AS err FROM est_delta GROUP BY round),
npr AS (SELECT id, rank / sum(rank) OVER () AS rank FROM pr)"""
_WALK_AT = ("(SELECT coalesce(min(round) FILTER (WHERE err < 1e-6 AND round < {m}), {m} - 1) FROM wround)")

VARIANT_DIFFERENCES_SQL = f"""WITH RECURSIVE {_ALL_METHODS},
m AS (SELECT 'power' AS method, id, rank FROM pr UNION ALL SELECT 'deferred_sinks', id, rank FROM dfin
      UNION ALL SELECT 'folded_sources', id, rank FROM ffin),
tops AS (SELECT method, list(id ORDER BY rank DESC, id) AS top FROM
         (SELECT method, id, rank, row_number() OVER (PARTITION BY method ORDER BY rank DESC, id) AS p FROM m) WHERE p <= 10 GROUP BY method),
pairs AS (SELECT a.method AS method_a, b.method AS method_b FROM tops a, tops b WHERE a.method < b.method)
SELECT p.method_a, p.method_b,
  (SELECT max(abs(coalesce(x.rank, 0.0) - coalesce(y.rank, 0.0))) FROM (SELECT id, rank FROM m WHERE method = p.method_a) x
     FULL JOIN (SELECT id, rank FROM m WHERE method = p.method_b) y ON x.id = y.id) AS max_diff,
  (SELECT top FROM tops WHERE method = p.method_a) = (SELECT top FROM tops WHERE method = p.method_b) AS same_top10
FROM pairs p"""
METHOD_MASS_SQL = f"""WITH RECURSIVE {_ALL_METHODS},
sp AS (SELECT id, (CASE WHEN id IN (SELECT id FROM linking) THEN 0.15 / 10000000.0 ELSE 0.0 END)
  + 0.85 * coalesce((SELECT sum((1.0 / 10000000.0) / d) FROM edges e JOIN deg ON deg.src = e.src WHERE e.dst = nodes.id), 0.0) AS rank FROM nodes),
m AS (SELECT 'power' AS method, id, rank FROM pr UNION ALL SELECT 'deferred_sinks', id, rank FROM dfin
      UNION ALL SELECT 'folded_sources', id, rank FROM ffin
      UNION ALL SELECT 'monte_carlo', id, rank FROM est_delta WHERE round = {_WALK_AT.format(m=40)}
      UNION ALL SELECT 'single_pass', id, rank FROM sp)
SELECT method, sum(rank) AS total, coalesce(sum(rank) FILTER (WHERE id NOT IN (SELECT id FROM linking)), 0.0) AS sink_mass,
  1 - sum(rank) AS deficit FROM m GROUP BY method"""
POWER_WALK_TOPS_SQL = f"""WITH RECURSIVE {_ALL_METHODS},
p AS (SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank FROM npr),
w AS (SELECT row_number() OVER (ORDER BY rank DESC, id) AS position, id, rank FROM est_delta WHERE round = {_WALK_AT.format(m=40)})
SELECT p.position::INT AS position, p.id AS power_id, p.rank AS power_score, w.id AS walk_id, w.rank AS walk_score,
  p.id IN (SELECT id FROM w WHERE position <= 10) AS in_both
FROM p JOIN w ON w.position = p.position WHERE p.position <= 10"""
WALK_ROUND_LIMITS_SQL = f"""WITH RECURSIVE {_ALL_METHODS},
lims AS (SELECT m, (SELECT coalesce(min(round) FILTER (WHERE err < 1e-6 AND round < m), m - 1) FROM wround) AS r
         FROM (VALUES (1), (5), (40)) v(m)),
ptop AS (SELECT id FROM npr ORDER BY rank DESC, id LIMIT 10),
wtop AS (SELECT lims.m, e.id, row_number() OVER (PARTITION BY lims.m ORDER BY e.rank DESC, e.id) AS p
         FROM lims JOIN est_delta e ON e.round = lims.r)
SELECT lims.m::INT AS max_iter, (lims.r + 1)::INT AS rounds,
  (SELECT count(*) FROM wtop WHERE wtop.m = lims.m AND p <= 10 AND id IN (SELECT id FROM ptop))::INT AS overlap,
  (SELECT max(abs(coalesce(e.rank, 0.0) - coalesce(n.rank, 0.0))) FROM (SELECT id, rank FROM est_delta WHERE round = lims.r) e
     FULL JOIN npr n ON n.id = e.id) AS max_abs_diff
FROM lims"""


def _file_variant_ctes(kind: str) -> str:
    """Per-file sink deferral (``kind="deferred"``) or source folding (``"folded"``); gives ``vfin``."""
    edges = ("fe AS (SELECT file, split_part(t, chr(9), 1)::BIGINT AS src, split_part(t, chr(9), 2)::BIGINT AS dst "
             "FROM kinds WHERE kind = 'valid')")
    common = f"""{edges},
fn AS (SELECT file, src AS id FROM fe UNION SELECT file, dst FROM fe),
fc AS (SELECT file, count(*)::DOUBLE AS n FROM fn GROUP BY file),
fd AS (SELECT file, src, count(*)::DOUBLE AS d FROM fe GROUP BY file, src)"""
    if kind == "deferred":
        sets = """vs AS (SELECT DISTINCT file, src AS id FROM fe),
ve AS (SELECT fe.file, fe.src, fe.dst FROM fe JOIN vs ON vs.file = fe.file AND vs.id = fe.dst),
vb AS (SELECT vs.file, vs.id, 0.15 / fc.n AS base FROM vs JOIN fc ON fc.file = vs.file)"""
    else:
        sets = """vs AS (SELECT DISTINCT file, dst AS id FROM fe),
vq AS (SELECT file, id FROM fn EXCEPT SELECT file, id FROM vs),
ve AS (SELECT fe.file, fe.src, fe.dst FROM fe JOIN vs ON vs.file = fe.file AND vs.id = fe.src),
vin AS (SELECT fe.file, fe.dst AS id, sum(0.85 * (0.15 / fc.n) / fd.d) AS s FROM fe JOIN vq ON vq.file = fe.file AND vq.id = fe.src
        JOIN fc ON fc.file = fe.file JOIN fd ON fd.file = fe.file AND fd.src = fe.src GROUP BY ALL),
vb AS (SELECT vs.file, vs.id, 0.15 / fc.n + coalesce(vin.s, 0.0) AS base FROM vs JOIN fc ON fc.file = vs.file
       LEFT JOIN vin ON vin.file = vs.file AND vin.id = vs.id)"""
    loop = f"""vit(file, i, id, rank) AS (
  SELECT vs.file, 0, vs.id, 1.0 / fc.n FROM vs JOIN fc ON fc.file = vs.file
  UNION ALL
  SELECT x.file, x.i + 1, x.id, vb.base + 0.85 * coalesce(s.inflow, 0.0)
  FROM vit x JOIN vb ON vb.file = x.file AND vb.id = x.id LEFT JOIN (
    SELECT q.file, e.dst, sum(q.rank / fd.d) AS inflow FROM vit q JOIN ve e ON e.file = q.file AND e.src = q.id
    JOIN fd ON fd.file = q.file AND fd.src = q.id GROUP BY q.file, e.dst) s ON s.file = x.file AND s.dst = x.id
  WHERE x.i < {_MAX_STEPS}),
verr AS (SELECT y.file, y.i - 1 AS k, max(abs(y.rank - z.rank)) AS e FROM vit y JOIN vit z
         ON y.file = z.file AND y.id = z.id AND z.i = y.i - 1 GROUP BY y.file, y.i),
vstop AS (SELECT file, min(k) + 1 AS i FROM verr WHERE e < 1e-6 GROUP BY file),
vr AS (SELECT vit.file, vit.id, vit.rank FROM vit JOIN vstop ON vstop.file = vit.file AND vstop.i = vit.i)"""
    if kind == "deferred":
        tail = """vfin AS (SELECT file, id, rank FROM vr UNION ALL
  SELECT t.file, t.id, 0.15 / fc.n + coalesce((SELECT sum(0.85 * r.rank / fd.d) FROM fe JOIN vr r ON r.file = fe.file AND r.id = fe.src
    JOIN fd ON fd.file = fe.file AND fd.src = fe.src WHERE fe.file = t.file AND fe.dst = t.id), 0.0)
  FROM (SELECT file, id FROM fn EXCEPT SELECT file, id FROM vs) t JOIN fc ON fc.file = t.file)"""
    else:
        tail = """vfin AS (SELECT file, id, rank FROM vr UNION ALL SELECT vq.file, vq.id, 0.15 / fc.n FROM vq JOIN fc ON fc.file = vq.file)"""
    return ",\n".join([common, sets, loop, tail])


EDGE_FILE_DEFERRED_RANKS_SQL = f"""WITH RECURSIVE {_EDGE_KINDS},
{_file_variant_ctes("deferred")}
SELECT file, id, rank, row_number() OVER (PARTITION BY file ORDER BY rank DESC, id) AS position FROM vfin"""
EDGE_FILE_FOLDED_RANKS_SQL = f"""WITH RECURSIVE {_EDGE_KINDS},
{_file_variant_ctes("folded")}
SELECT file, id, rank, row_number() OVER (PARTITION BY file ORDER BY rank DESC, id) AS position FROM vfin"""
