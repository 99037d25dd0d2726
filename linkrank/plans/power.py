"""PageRank by power iteration, and the variants that rank sinks late or fold source pages in.

Notation: ``alpha`` is the teleport probability (default 0.15) and ``1 - alpha`` the damping. For
``N`` nodes (distinct edge endpoints) and ``deg(u)`` edge rows leaving ``u``::

    r_0(v)     = 1/N
    r_{k+1}(v) = alpha/N + (1 - alpha) * sum over edge rows u->v of r_k(u) / deg(u)
    error_k    = max over v of |r_{k+1}(v) - r_k(v)|      stop after the first k with error_k < eps

Rank that reaches a sink is not passed on, so ranks sum to less than one; see
:func:`linkrank.operators.ranks.normalize_scores` for the normalised form. Every method accepts a
``group`` column to rank many independent graphs (for example one per input file) in one loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.graph import node_degrees
from linkrank.plans.blocks import LinkBlocks, pack_links, restricted
from linkrank.plans.flood import Stored
from linkrank.plans.iteration import RankRun, iterate, iterate_dampings
from linkrank.plans.layout import EdgeLayout, key_cols, prepare_layout
from linkrank.session import shuffle_partitions

DEFAULT_ALPHA = 0.15
DEFAULT_EPS = 1e-6
# Group tables up to this many rows are broadcast; larger ones are joined with a shuffle.
GROUP_BROADCAST_ROWS = 100_000


def check_params(alpha: float, eps: float, max_iter: int | None) -> None:
    """Reject parameters for which the iteration is undefined or might never stop."""
    if max_iter is not None and max_iter < 1:
        raise ValueError("max_iter must be None (unlimited) or at least 1")
    if eps < 0:
        raise ValueError("eps must be >= 0")
    if not (0 < alpha <= 1 or (alpha == 0 and max_iter is not None)):
        raise ValueError("alpha must be in (0, 1], or 0 together with max_iter")
    if eps == 0 and max_iter is None:
        raise ValueError("eps = 0 needs max_iter")


def _small(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= GROUP_BROADCAST_ROWS else df


def with_node_count(nodes: DataFrame, group: str | None, num_nodes: int | None = None,
                    counted: DataFrame | None = None) -> DataFrame:
    """Add ``n`` (DOUBLE): the declared node count, else the number of nodes of each graph.

    ``counted`` is the node table to count (``nodes`` itself when omitted). With a group column the
    per-graph counts form a table with one row per graph, joined back by broadcast when small.
    """
    if num_nodes is not None:
        return nodes.withColumn("n", F.lit(float(num_nodes)))
    base = counted if counted is not None else nodes
    if not group:
        # An empty graph has no rows to divide; a NULL count keeps constant folding from dividing by 0.
        count = base.count()
        return nodes.withColumn("n", F.lit(float(count)) if count else F.lit(None).cast("double"))
    counts = base.groupBy(group).agg(F.count(F.lit(1)).cast("double").alias("n"))
    return nodes.join(_small(counts, counts.count()), group)


def _full_nodes(edges: DataFrame, group: str | None) -> DataFrame:
    parts = shuffle_partitions(edges.sparkSession)
    return node_degrees(edges, group).repartition(parts, *key_cols(group), "id").persist()


def _layout(edges: DataFrame, group: str | None) -> EdgeLayout | LinkBlocks:
    """Links ready for iteration: packed in blocks, or as rows if they form many graphs."""
    return prepare_layout(edges, group) if group else pack_links(edges)


def _damped_weight(alpha: float) -> Column:
    return F.when(F.col("out_degree") > 0, F.lit(1.0 - alpha) / F.col("out_degree"))


def initial_ranks(edges: DataFrame, alpha: float = DEFAULT_ALPHA, num_nodes: int | None = None,
                  group: str | None = None) -> DataFrame:
    """Every node with start rank ``1/N`` and teleport share ``alpha/N``: ``(id, rank, base)``.

    An empty graph gives no rows (the count is never used as a divisor for a row).
    """
    keys = key_cols(group)
    nodes = with_node_count(node_degrees(edges, group), group, num_nodes)
    return nodes.select(*keys, "id", (1.0 / F.col("n")).alias("rank"),
                        (F.lit(alpha) / F.col("n")).alias("base"))


def contributions(edges: DataFrame, ranks: DataFrame | None = None, alpha: float = DEFAULT_ALPHA,
                  num_nodes: int | None = None) -> DataFrame:
    """Share of rank each edge row passes on: ``(src, dst, contribution)``.

    ``contribution = (1 - alpha) * rank(src) / deg(src)``; without ``ranks`` the start rank
    ``1/N`` is used. The degree join relies on adaptive skew-join splitting for sources with very
    many out-links.
    """
    deg = node_degrees(edges)
    if ranks is None:
        deg = with_node_count(deg, None, num_nodes).withColumn("rank", 1.0 / F.col("n"))
    else:
        deg = deg.join(ranks.select("id", "rank"), "id")
    sender = deg.where("out_degree > 0").select(
        F.col("id").alias("src"), (F.lit(1.0 - alpha) * F.col("rank") / F.col("out_degree")).alias("c"))
    return edges.select("src", "dst").join(sender, "src").select("src", "dst", F.col("c").alias("contribution"))


def pagerank_step(edges: DataFrame, ranks: DataFrame | None = None, alpha: float = DEFAULT_ALPHA,
                  num_nodes: int | None = None) -> DataFrame:
    """One update: damped inflow along every edge plus ``alpha/N`` for every node: ``(id, rank)``.

    Without ``ranks`` the update starts from the uniform ``1/N``.
    """
    nodes = with_node_count(node_degrees(edges), None, num_nodes)
    inflow = contributions(edges, ranks, alpha, num_nodes).groupBy(F.col("dst").alias("id")).agg(
        F.sum("contribution").alias("inflow"))
    return nodes.join(inflow, "id", "left").select(
        "id", (F.lit(alpha) / F.col("n") + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))


def pagerank(edges: DataFrame, alpha: float = DEFAULT_ALPHA, eps: float = DEFAULT_EPS,
             max_iter: int | None = None, num_nodes: int | None = None, group: str | None = None,
             state_path: str | None = None, layout=None, keep: tuple = (),
             measure: str = "max", cut_every: int = 1) -> RankRun:
    """Power iteration until the largest change per node is below ``eps``.

    Returns ranks ``(group?, id, rank)`` together with the error of every iteration. Pass a
    prepared ``layout`` (from :func:`linkrank.plans.blocks.pack_links` or
    :func:`linkrank.plans.layout.prepare_layout`) to share its links between runs, and ``state_path`` to make the run resumable after a stop. ``keep`` and
    ``measure`` and ``cut_every`` are passed to :func:`linkrank.plans.iteration.iterate`.
    """
    check_params(alpha, eps, max_iter)
    own = layout is None
    layout = layout or (_layout(edges, group) if cut_every == 1 else prepare_layout(edges, group))
    keys = key_cols(group)
    nodes = with_node_count(layout.nodes, group, num_nodes)
    state = nodes.select(*keys, "id", (1.0 / F.col("n")).alias("rank"),
                         (F.lit(alpha) / F.col("n")).alias("base"), _damped_weight(alpha).alias("w"))
    run = iterate(layout, state, eps, max_iter, state_path, keep, measure, cut_every)
    if own:
        layout.release()
    return run


def pagerank_for_alphas(edges: DataFrame, alphas: tuple[float, ...], eps: float = DEFAULT_EPS,
                        max_iter: int | None = None) -> dict[float, RankRun]:
    """:func:`pagerank` for each teleport probability in ``alphas``, with one pass over the links per iteration for all."""
    for alpha in alphas:
        check_params(alpha, eps, max_iter)
    layout = pack_links(edges)
    weight = F.when(F.col("out_degree") > 0, 1.0 / F.col("out_degree"))
    state = with_node_count(layout.nodes, None).select("id", (1.0 / F.col("n")).alias("rank"), F.lit(0.0).alias("base"), weight.alias("w"))
    runs = iterate_dampings(layout, state, alphas, eps, max_iter)
    layout.release()
    return runs


def personalized_pagerank(edges: DataFrame, restart: DataFrame, alpha: float = DEFAULT_ALPHA,
                          eps: float = DEFAULT_EPS, max_iter: int | None = None) -> RankRun:
    """Power iteration in which the surfer restarts only at the pages ``restart(id)``, each equally likely.

    Repeated ids count once, and ids that are no nodes do not count. Pages that no path of links reaches
    from the restart pages rank 0; without any restart page, all do.
    """
    check_params(alpha, eps, max_iter)
    layout = _layout(edges, None)
    chosen = layout.nodes.join(restart.select("id").distinct(), "id", "left_semi").select("id").persist()
    count = chosen.count()
    share = F.when(F.col("chosen"), F.lit(1.0 / max(1, count))).otherwise(F.lit(0.0))
    nodes = layout.nodes.join(chosen.withColumn("chosen", F.lit(True)), "id", "left")
    state = nodes.select("id", share.alias("rank"), (share * alpha).alias("base"), _damped_weight(alpha).alias("w"))
    run = iterate(layout, state, eps, max_iter)
    chosen.unpersist()
    layout.release()
    return run


def _inflow_once(edges: DataFrame, senders: DataFrame, keys: list[str]) -> DataFrame:
    """One propagation along ``edges`` from ``senders(keys, src, m)``: ``(keys, id, inflow)``."""
    return (edges.select(*keys, "src", "dst").join(senders, [*keys, "src"])
            .groupBy(*keys, F.col("dst").alias("id")).agg(F.sum("m").alias("inflow")))


def _packed_run(method: Callable, edges: DataFrame, layout: LinkBlocks | None, *params) -> RankRun:
    """``method`` over ``layout``, or over the links of ``edges`` packed for this run alone."""
    packed = layout or pack_links(edges)
    run = method(packed, *params)
    if layout is None:
        packed.release()
    return run


def _packed_inflow(layout: LinkBlocks, senders: DataFrame) -> DataFrame:
    """``base`` of each page plus what it gets from one update of ``senders(id, rank, base, w)``: ``(id, rank)``."""
    return iterate(layout, senders, 0.0, 1).ranks


def _deferred_sinks(layout: LinkBlocks, alpha: float, eps: float, max_iter: int | None, num_nodes: int | None) -> RankRun:
    """:func:`pagerank_deferred_sinks` of a single graph, over packed links."""
    nodes = with_node_count(layout.nodes, None, num_nodes)
    base, links_on = F.lit(alpha) / F.col("n"), F.col("out_degree") > 0
    inner = restricted(layout, layout.places.rows.select("block", F.col("out_degree").alias("label")), lambda source, target: target > 0)
    # Sinks stay at 0 meanwhile: nothing reaches them, so they do not count for the error either.
    state = nodes.select("id", F.when(links_on, 1.0 / F.col("n")).otherwise(0.0).alias("rank"),
                         F.when(links_on, base).otherwise(0.0).alias("base"), _damped_weight(alpha).alias("w"))
    run = iterate(inner, state, eps, max_iter)
    inner.release()
    ranked = nodes.join(run.ranks, "id")
    after = _packed_inflow(layout, ranked.select("id", "rank", base.alias("base"), _damped_weight(alpha).alias("w")))
    ranks = ranked.join(after.withColumnRenamed("rank", "after"), "id").select("id", F.when(links_on, F.col("rank")).otherwise(F.col("after")).alias("rank"))
    return RankRun(Stored(ranks).rows, run.trace, run.iterations)


def _folded_sources(layout: LinkBlocks, alpha: float, eps: float, max_iter: int | None, num_nodes: int | None) -> RankRun:
    """:func:`pagerank_folded_sources` of a single graph, over packed links."""
    nodes = with_node_count(layout.nodes, None, num_nodes)
    held, linked = F.lit(alpha) / F.col("n"), F.col("in_degree") > 0
    base = _packed_inflow(layout, nodes.select("id", held.alias("rank"), held.alias("base"), F.when(~linked, _damped_weight(alpha)).alias("w")))
    # Source pages pass nothing on while the others are iterated, and their own rank is their base.
    state = nodes.join(base.withColumnRenamed("rank", "base"), "id").select(
        "id", F.when(linked, 1.0 / F.col("n")).otherwise(held).alias("rank"), "base", F.when(linked, _damped_weight(alpha)).alias("w"))
    return iterate(layout, state, eps, max_iter)


def pagerank_deferred_sinks(edges: DataFrame, alpha: float = DEFAULT_ALPHA, eps: float = DEFAULT_EPS,
                            max_iter: int | None = None, num_nodes: int | None = None,
                            group: str | None = None, layout: LinkBlocks | None = None) -> RankRun:
    """Iterate only on nodes with out-links; rank sinks once from the final vector.

    Degrees still count edges into sinks, and the error is measured over the iterated nodes only.
    The iterated scores equal the baseline's iterates; sink scores are one step ahead of them. ``layout`` holds
    the packed links of a single graph, if other runs share them.
    """
    check_params(alpha, eps, max_iter)
    if not group:
        return _packed_run(_deferred_sinks, edges, layout, alpha, eps, max_iter, num_nodes)
    keys = key_cols(group)
    full = _full_nodes(edges, group)
    full_n = with_node_count(full, group, num_nodes)
    linking = full.where("out_degree > 0").select(*keys, F.col("id").alias("dst"))
    inner = edges.select(*keys, "src", "dst").join(linking, [*keys, "dst"], "left_semi")
    layout = _layout(inner, group)
    state = full_n.where("out_degree > 0").select(
        *keys, "id", (1.0 / F.col("n")).alias("rank"), (F.lit(alpha) / F.col("n")).alias("base"),
        _damped_weight(alpha).alias("w"))
    run = iterate(layout, state, eps, max_iter)
    senders = run.ranks.join(full, [*keys, "id"]).select(
        *keys, F.col("id").alias("src"), (F.col("rank") * _damped_weight(alpha)).alias("m"))
    sinks = full_n.where("out_degree = 0")
    into_sinks = edges.join(sinks.select(*keys, F.col("id").alias("dst")), [*keys, "dst"], "left_semi")
    sink_ranks = sinks.join(_inflow_once(into_sinks, senders, keys), [*keys, "id"], "left").select(
        *keys, "id", (F.lit(alpha) / F.col("n") + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
    ranks = run.ranks.unionByName(sink_ranks).checkpoint(eager=True)
    layout.release()
    full.unpersist()
    return RankRun(ranks, run.trace, run.iterations)


def folded_base(edges: DataFrame, alpha: float = DEFAULT_ALPHA, num_nodes: int | None = None,
                group: str | None = None, nodes: DataFrame | None = None) -> DataFrame:
    """Constant inflow of each node with in-links when source nodes are held at ``alpha/N``.

    ``base(v) = alpha/N + (1 - alpha) * sum over edges q->v from source nodes q of (alpha/N)/deg(q)``.
    Returns ``(group?, id, base)``; source nodes get no row.
    """
    keys = key_cols(group)
    full = nodes if nodes is not None else node_degrees(edges, group)
    full_n = with_node_count(full, group, num_nodes)
    sources = full_n.where("in_degree = 0").select(
        *keys, F.col("id").alias("src"),
        (F.lit(alpha) / F.col("n") * _damped_weight(alpha)).alias("m"))
    return full_n.where("in_degree > 0").join(_inflow_once(edges, sources, keys), [*keys, "id"], "left").select(
        *keys, "id", (F.lit(alpha) / F.col("n") + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("base"))


def pagerank_folded_sources(edges: DataFrame, alpha: float = DEFAULT_ALPHA, eps: float = DEFAULT_EPS,
                            max_iter: int | None = None, num_nodes: int | None = None,
                            group: str | None = None, layout: LinkBlocks | None = None) -> RankRun:
    """Hold source nodes at ``alpha/N``, fold their constant inflow into a base, iterate the rest.

    The fixed point equals the baseline's; the trajectory (and so the iteration count) may differ
    by an iteration or two. ``layout`` holds the packed links of a single graph, if other runs share them.
    """
    check_params(alpha, eps, max_iter)
    if not group:
        return _packed_run(_folded_sources, edges, layout, alpha, eps, max_iter, num_nodes)
    keys = key_cols(group)
    full = _full_nodes(edges, group)
    full_n = with_node_count(full, group, num_nodes)
    base = folded_base(edges, alpha, num_nodes, group, nodes=full)
    receiving = full.where("in_degree > 0").select(*keys, F.col("id").alias("src"))
    inner = edges.select(*keys, "src", "dst").join(receiving, [*keys, "src"], "left_semi")
    layout = _layout(inner, group)
    state = full_n.where("in_degree > 0").join(base, [*keys, "id"]).select(
        *keys, "id", (1.0 / F.col("n")).alias("rank"), "base", _damped_weight(alpha).alias("w"))
    run = iterate(layout, state, eps, max_iter)
    held = full_n.where("in_degree = 0").select(*keys, "id", (F.lit(alpha) / F.col("n")).alias("rank"))
    ranks = run.ranks.unionByName(held).checkpoint(eager=True)
    layout.release()
    full.unpersist()
    return RankRun(ranks, run.trace, run.iterations)


def pagerank_single_pass(edges: DataFrame, num_nodes: int | DataFrame, alpha: float = DEFAULT_ALPHA,
                         listed: DataFrame | None = None, group: str | None = None) -> DataFrame:
    """One-pass estimate from the constant start ``1/D`` with a declared node count ``D``.

    Only nodes with an adjacency row (sources of ``edges`` plus the ids in ``listed``) get the
    teleport share ``alpha/D``; every node gets ``(1 - alpha) * sum over u->v of (1/D)/deg(u)``.
    ``num_nodes`` is a number, or a table ``(group, n)`` of declared counts per graph. No join with
    a rank vector is needed because the start rank is constant. Returns ``(group?, id, rank)``.
    """
    keys = key_cols(group)
    deg = edges.groupBy(*keys, F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    rows = deg.select(*keys, "id")
    if listed is not None:
        rows = rows.unionByName(listed.select(*keys, "id"))
    rows = rows.distinct().withColumn("listed", F.lit(True))
    targets = edges.select(*keys, F.col("dst").alias("id")).distinct()
    nodes = rows.join(targets, [*keys, "id"], "full")
    if isinstance(num_nodes, DataFrame):
        declared = num_nodes.select(*keys, F.col("n").cast("double").alias("n"))
        nodes = nodes.join(F.broadcast(declared), keys)
        senders = deg.join(F.broadcast(declared), keys)
    else:
        nodes = nodes.withColumn("n", F.lit(float(num_nodes)))
        senders = deg.withColumn("n", F.lit(float(num_nodes)))
    senders = senders.select(*keys, F.col("id").alias("src"),
                             (F.lit(1.0 - alpha) / F.col("n") / F.col("out_degree")).alias("m"))
    inflow = _inflow_once(edges, senders, keys)
    teleport = F.when(F.col("listed"), F.lit(alpha) / F.col("n")).otherwise(F.lit(0.0))
    return nodes.join(inflow, [*keys, "id"], "left").select(
        *keys, "id", (teleport + F.coalesce(F.col("inflow"), F.lit(0.0))).alias("rank"))
