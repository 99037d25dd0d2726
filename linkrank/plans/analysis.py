"""Comparisons of ranking runs: parameter sweeps, method agreement, score mass and positions.

Everything works on rank tables ``(id, rank)``; only small summaries (top-k lists, per-run
scalars) reach the driver.
"""

from __future__ import annotations

import math

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import node_degrees
from linkrank.operators.ranks import best_scores, normalize_scores, sort_ranks, top_k
from linkrank.plans import power, walks
from linkrank.plans.iteration import RankRun
from linkrank.session import checkpoint_dir, side_by_side


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def alpha_sweep(edges: DataFrame, alphas=(0.10, 0.15, 0.50), eps: float = power.DEFAULT_EPS,
                max_iter: int | None = None) -> tuple[DataFrame, dict]:
    """Power iteration for several teleport probabilities at once, which share what passes along the links.

    Returns ``(alpha, id, rank, iterations)`` rows and the run of each alpha (with its trace).
    """
    runs = power.pagerank_for_alphas(edges, tuple(alphas), eps, max_iter)
    rows = _union([r.ranks.select(F.lit(float(a)).alias("alpha"), "id", "rank",
                                  F.lit(r.num_iterations).cast("int").alias("iterations"))
                   for a, r in runs.items()])
    return rows, runs


def compare_convergence(traces: dict[str, DataFrame]) -> DataFrame:
    """Error curves side by side: one row per iteration, one error column per named run.

    A run's column is NULL once it has stopped.
    """
    names = list(traces)
    labelled = _union([t.select(F.lit(n).alias("_run"), "iteration", "error") for n, t in traces.items()])
    return labelled.groupBy("iteration").pivot("_run", names).agg(F.first("error")).orderBy("iteration")


def positions_of(ranks: DataFrame, ids: DataFrame) -> DataFrame:
    """The places of a few ``ids`` in the ranking ``ranks(id, rank)``: ``(id, position)``.

    Counts the rows before each of them instead of sorting all: by rank descending, then id.
    """
    few = F.broadcast(ranks.join(F.broadcast(ids.select("id")), "id", "left_semi").select(F.col("id").alias("_id"), F.col("rank").alias("_rank")))
    rank, at = F.col("rank"), F.col("_rank")
    before = (rank > at) | (at.isNull() & rank.isNotNull()) | (rank.eqNullSafe(at) & (F.col("id") <= F.col("_id")))
    return ranks.join(few, before).groupBy(F.col("_id").alias("id")).agg(F.count(F.lit(1)).alias("position"))


def shift_table(baseline: DataFrame, others: dict, k: int = 10, label: str = "run") -> DataFrame:
    """Where the baseline's ``k`` best ids land in other rankings.

    ``baseline`` and each ranking are ``(id, rank)``; positions are 1-based by rank descending,
    then id. Returns ``(id, baseline_position, <label>, position, shift)``, position NULL when the
    id is not ranked there and ``shift = position - baseline_position``.
    """
    checkpoint_dir(baseline.sparkSession)
    base = top_k(baseline.select("id", "rank"), k).select("id", F.col("position").alias("baseline_position")).checkpoint(eager=True)
    ids = base.select("id")
    out = []
    for name, ranks in others.items():
        pos = positions_of(ranks.select("id", "rank"), ids)
        out.append(base.join(pos, "id", "left").select(
            "id", "baseline_position", F.lit(name).alias(label), "position",
            (F.col("position") - F.col("baseline_position")).alias("shift")))
    return _union(out)


def compare_rankings(run_ranks: DataFrame, baseline_run: str, k: int = 10) -> DataFrame:
    """Where the baseline run's top ``k`` land in every other run of a scores table.

    Scores per run and id are the largest non-null rank. Positions of all runs come from one
    distributed numbering keyed by run. Returns ``(id, baseline_position, run, position, shift)``.
    """
    scores = best_scores(run_ranks)
    positions = sort_ranks(scores, group=["run"])
    base = positions.where((F.col("run") == baseline_run) & (F.col("position") <= k)).select(
        "id", F.col("position").alias("baseline_position"))
    # The run labels are few: every baseline id is paired with each of them by an explode, so ids
    # missing from a run still get a row, with a NULL position.
    run_list = sorted(r["run"] for r in run_ranks.select("run").distinct().collect() if r["run"] != baseline_run)
    if not run_list:
        return base.select("id", "baseline_position", F.lit(None).cast("string").alias("run"),
                           F.lit(None).cast("bigint").alias("position"),
                           F.lit(None).cast("bigint").alias("shift")).limit(0)
    grid = base.select("id", "baseline_position", F.explode(F.array(*[F.lit(r) for r in run_list])).alias("run"))
    found = positions.join(base.select("id"), "id", "left_semi").select("id", "run", "position")
    out = grid.join(found, ["id", "run"], "left")
    return out.select("id", "baseline_position", "run", "position",
                      (F.col("position") - F.col("baseline_position")).alias("shift"))


def rank_mass(ranks: DataFrame, edges: DataFrame, label: str | None = None) -> DataFrame:
    """How far scores are from summing to one: ``(label?, total, sink_mass, deficit)``.

    ``sink_mass`` is the score held by sinks, whose rank power iteration does not pass on.
    """
    deg = node_degrees(edges).select("id", "out_degree")
    keys = [label] if label else []
    joined = ranks.join(deg, "id", "left")
    return joined.groupBy(*keys).agg(
        F.sum("rank").alias("total"),
        F.coalesce(F.sum(F.when(F.col("out_degree") == 0, F.col("rank"))), F.lit(0.0)).alias("sink_mass")
    ).withColumn("deficit", F.lit(1.0) - F.col("total"))


def normalized_power_ranks(edges: DataFrame, alpha: float = power.DEFAULT_ALPHA,
                           eps: float = power.DEFAULT_EPS) -> DataFrame:
    """Power-iteration ranks divided by their total (textbook PageRank with sink mass spread)."""
    return normalize_scores(power.pagerank(edges, alpha=alpha, eps=eps).ranks)


def approximate_pagerank(edges: DataFrame, alpha: float = power.DEFAULT_ALPHA,
                         rel_tol: float = 0.01) -> DataFrame:
    """Normalised PageRank within ``rel_tol`` relative error of every node: ``(id, score)``.

    An update that changes no node by more than ``t * alpha/N`` leaves at most ``t`` times each node's
    final rank to come: later changes are at most ``t`` times what the teleport share ``alpha/N``
    itself adds along the links. Normalising at most doubles the relative error, so the iteration
    stops below ``0.49 * rel_tol * alpha/N``, on any graph.
    """
    n = node_degrees(edges).count()
    if n == 0:
        return edges.sparkSession.createDataFrame([], "id long, score double")
    run = power.pagerank(edges, alpha=alpha, eps=0.49 * rel_tol * alpha / n)
    return normalize_scores(run.ranks).select("id", F.col("rank").alias("score"))


def top_lists_agree(a: DataFrame, b: DataFrame, k: int = 10) -> bool:
    """Whether two rankings have the same ``k`` best ids in the same order (ties to smaller id)."""
    la = [r["id"] for r in top_k(a, k).orderBy("position").collect()]
    lb = [r["id"] for r in top_k(b, k).orderBy("position").collect()]
    return la == lb


def variant_agreement(rankings: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """Largest score difference and top-``k`` agreement for every unordered pair of methods.

    The rankings are pivoted to one row per id, so all pairs come from one aggregation.
    Returns ``(method_a, method_b, max_diff, same_top10)`` with ``method_a < method_b``.
    """
    names = sorted(rankings)
    labelled = _union([r.select(F.lit(n).alias("method"), "id", "rank") for n, r in rankings.items()])
    wide = labelled.groupBy("id").pivot("method", names).agg(F.first("rank"))
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    diffs = wide.agg(*[F.max(F.abs(F.coalesce(F.col(a), F.lit(0.0)) - F.coalesce(F.col(b), F.lit(0.0))))
                       .alias(f"{a}|{b}") for a, b in pairs]).first()
    tops = {n: [r["id"] for r in top_k(rankings[n], k).orderBy("position").collect()] for n in names}
    rows = [(a, b, float(diffs[f"{a}|{b}"] or 0.0), tops[a] == tops[b]) for a, b in pairs]
    spark = labelled.sparkSession
    return spark.createDataFrame(rows, "method_a string, method_b string, max_diff double, same_top10 boolean")


def power_vs_walk_top_k(power_scores: DataFrame, walk_scores: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` of two score vectors side by side, by position, with whether each power id is in both."""
    p = top_k(power_scores, k).select("position", F.col("id").alias("power_id"), F.col("rank").alias("power_score"))
    w = top_k(walk_scores, k).select("position", F.col("id").alias("walk_id"), F.col("rank").alias("walk_score"))
    walk_ids = [r["walk_id"] for r in w.collect()]
    return p.join(w, "position", "full").select(
        F.col("position").cast("int"), "power_id", "power_score", "walk_id", "walk_score",
        F.col("power_id").isin(walk_ids).alias("in_both"))


def iteration_limit_sensitivity(edges: DataFrame, limits=(1, 2, 5, 10), alpha: float = power.DEFAULT_ALPHA,
                                eps: float = power.DEFAULT_EPS, k: int = 10) -> DataFrame:
    """Positions of the converged top ``k`` when power iteration is cut off after ``m`` updates.

    One run to convergence keeps its iterates after each limit. Returns
    ``(max_iter, id, baseline_position, position)``.
    """
    run = power.pagerank(edges, alpha=alpha, eps=eps, keep=tuple(limits))
    table = shift_table(run.ranks, {m: run.snapshots[m] for m in limits}, k, label="max_iter")
    return table.select(F.col("max_iter").cast("int"), "id", F.col("baseline_position").cast("int"), "position")


def walk_rounds_sensitivity(edges: DataFrame, rounds=(1, 5, 40), alpha: float = power.DEFAULT_ALPHA,
                            eps: float = power.DEFAULT_EPS, seed: int = walks.DEFAULT_SEED,
                            k: int = 10) -> DataFrame:
    """How well random walks after ``m`` rounds match normalised power ranks.

    One walk run up to the largest ``m`` supplies every smaller limit. Returns
    ``(max_iter, rounds, overlap, max_abs_diff)``: rounds actually done, how many of the walk's top
    ``k`` are in the power top ``k``, and the largest score difference over all nodes.
    """
    both = side_by_side(edges.sparkSession, {
        "power": lambda: normalized_power_ranks(edges, alpha, eps).checkpoint(eager=True),
        "walks": partial(walks.pagerank_monte_carlo, edges, alpha, eps, max(rounds), seed, keep=tuple(rounds))})
    reference, run = both["power"], both["walks"]
    ref_top = {r["id"] for r in top_k(reference, k).collect()}
    rows = []
    for m in rounds:
        done, ranks = run.snapshots[m]
        top = {r["id"] for r in top_k(ranks, k).collect()}
        diff = ranks.join(reference.select("id", F.col("rank").alias("_ref")), "id", "full").agg(
            F.max(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("_ref", F.lit(0.0))))).first()[0]
        rows.append((m, done, len(top & ref_top), float(diff or 0.0)))
    return edges.sparkSession.createDataFrame(rows, "max_iter int, rounds int, overlap int, max_abs_diff double")


def walk_vs_power_error_bound(edges: DataFrame, rounds=(1, 5, 10, 40), alpha: float = power.DEFAULT_ALPHA,
                              eps: float = power.DEFAULT_EPS, seed: int = walks.DEFAULT_SEED,
                              risk: float = 1e-3) -> DataFrame:
    """Observed and guaranteed distance between walk estimates and normalised power ranks.

    The estimate after ``m`` rounds is a node's share ``V/T`` of all visits. For a node of rank ``r``,
    ``V - r*T`` is a sum of ``m*N`` independent walks' terms with mean 0. A walk's length is at most
    geometric, so a term's variance is at most ``2r(1+r)/alpha^2``, and with chance ``1 - risk/2`` no
    walk is longer than ``h = ln(2mN/risk) / -ln(1-alpha)``. Bernstein's inequality over all ``N`` nodes
    then bounds every difference at once with chance ``1 - risk``, from the first round on. Returns
    ``(rounds, max_abs_diff, l1_diff, bound)``.
    """
    spark = edges.sparkSession
    reference = normalized_power_ranks(edges, alpha, eps).checkpoint(eager=True)
    n, top = reference.agg(F.count("*"), F.max("rank")).first()
    if not n:
        return spark.createDataFrame([], "rounds int, max_abs_diff double, l1_diff double, bound double")
    graph = walks.WalkGraph(edges)
    visits = walks.random_walk_visits(graph, alpha, max(rounds), seed)
    graph.release()
    # All limits are compared in one pass over the visits.
    counts = visits.groupBy("id").agg(*[F.sum(F.when(F.col("round") < m, F.col("visits"))).alias(f"first_{m}") for m in rounds])
    totals = counts.agg(*[F.sum(f"first_{m}") for m in rounds]).first()
    diffs = [F.abs(F.coalesce(F.col(f"first_{m}") / total, F.lit(0.0)) - F.coalesce("rank", F.lit(0.0))) for m, total in zip(rounds, totals)]
    seen = counts.join(reference, "id", "full").agg(*[f(d) for d in diffs for f in (F.max, F.sum)]).first()
    out = []
    for m, total, largest, summed in zip(rounds, totals, seen[::2], seen[1::2]):
        longest = 1 + math.log(2 * m * n / risk) / -math.log(1 - alpha) if alpha < 1 else 1.0
        chance = math.log(4 * n / risk)
        spread = math.sqrt(2 * m * n * chance * 2 * top * (1 + top) / alpha ** 2)
        # The reference itself is within eps/alpha of the fixed point.
        bound = (spread + 2 / 3 * longest * chance) / total + eps / alpha
        out.append((m, float(largest), float(summed), min(1.0, bound)))
    return spark.createDataFrame(out, "rounds int, max_abs_diff double, l1_diff double, bound double")


def watch_node_report(edges: DataFrame, watch: DataFrame, ranks: DataFrame | None = None) -> DataFrame:
    """Per distinct watched id: power rank, position and degrees, or NULLs and zeros off-graph."""
    ranks = ranks if ranks is not None else power.pagerank(edges).ranks
    ids = watch.select("id").distinct()
    pos = sort_ranks(ranks.select("id", "rank")).join(ids, "id", "left_semi")
    deg = node_degrees(edges).join(ids, "id", "left_semi")
    return ids.join(pos, "id", "left").join(deg, "id", "left").select(
        "id", "rank", "position",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"))


def convergence_trace(edges: DataFrame, method: str = "power", alpha: float = power.DEFAULT_ALPHA,
                      eps: float = power.DEFAULT_EPS, max_iter: int | None = None,
                      seed: int = walks.DEFAULT_SEED) -> DataFrame:
    """The error of every iteration of one method: ``(iteration, error)``, iteration from 0.

    ``method`` is ``power``, ``deferred_sinks``, ``folded_sources`` or ``monte_carlo`` (for which
    the error of round ``k`` is measured against round ``k - 1``).
    """
    if method == "monte_carlo":
        return walks.pagerank_monte_carlo(edges, alpha, eps, max_iter, seed).trace
    runner = {"power": power.pagerank, "deferred_sinks": power.pagerank_deferred_sinks,
              "folded_sources": power.pagerank_folded_sources}[method]
    return runner(edges, alpha=alpha, eps=eps, max_iter=max_iter).trace
