"""What surrounds a page in the link graph: the pages that lift its rank, and the pages it is related to.

Both start from a given list of pages and meet the graph by joins on page ids, so the work grows with the links
around those pages and not with all pairs of pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import out_degrees, restrict_edges
from linkrank.operators.ranks import top_k
from linkrank.operators.sizing import bounded_broadcast
from linkrank.plans import power
from linkrank.plans.flood import Stored

#: Sources that make more pairs than this are heavy, and so many of them at most are treated as such.
HEAVY_PAIRS, MOST_HEAVY = 1_000_000, 12


def rank_support(edges: DataFrame, watch: DataFrame, ranks: DataFrame, alpha: float = power.DEFAULT_ALPHA) -> DataFrame:
    """How much rank each linking page passes to each watched page: ``(id, source, links, support, share)``.

    ``support`` is the damped part of the source's rank that flows along its ``links`` to ``id``, and ``share`` its
    part of all support of ``id``. A page lifted by few sources of equal share looks like the target of a link
    farm. Links of a page to itself count; watched pages without in-links give no rows.
    """
    into = restrict_edges(edges, watch, on="dst").groupBy(F.col("dst").alias("id"), F.col("src").alias("source")).agg(F.count(F.lit(1)).alias("links"))
    senders = ranks.join(out_degrees(edges), "id").select(
        F.col("id").alias("source"), (F.lit(1.0 - alpha) * F.col("rank") / F.col("out_degree")).alias("per_link"))
    support = into.join(senders, "source").select("id", "source", "links", (F.col("links") * F.col("per_link")).alias("support"))
    # One row a watched page; joined by broadcast, a page with very many in-links stays spread over all tasks.
    totals = bounded_broadcast(support.groupBy("id").agg(F.sum("support").alias("total")))
    return support.join(totals, "id").select("id", "source", "links", "support", (F.col("support") / F.col("total")).alias("share"))


def heavy_sources(links: DataFrame, watched: DataFrame) -> list[int]:
    """The few sources that link to so many pages, watched and others, that their pairs should not be made one by one."""
    pairs = out_degrees(links).join(watched.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("watched")), "id")
    pairs = pairs.select("id", (F.col("out_degree") * F.col("watched")).alias("pairs")).where(F.col("pairs") > HEAVY_PAIRS)
    return [r.id for r in pairs.orderBy(F.col("pairs").desc(), "id").limit(MOST_HEAVY).collect()]


def related_pages(edges: DataFrame, watch: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pages most often linked to together with each watched page: ``(id, position, related_id, common, similarity)``.

    ``common`` counts the pages that link to both, and ``similarity`` divides it by those that link to either.
    Repeated links count once and links of a page to itself do not; ties go to the smaller id.

    A source that links to a large part of the graph relates every watched page to all of it. Which of these heavy
    sources link to a page is kept as a bit each, and counted for the pairs that other sources make. Of the pages
    that share nothing else with a watched page, those with the fewest in-links are the most similar, so ``k + 1``
    pages of each set of heavy sources are enough (one may be the watched page itself).
    """
    stored = Stored(edges.where("src != dst").select("src", "dst").distinct())
    links = stored.rows
    watched = restrict_edges(links, watch, on="dst").select("src", F.col("dst").alias("id"))
    heavy = heavy_sources(links, watched)
    bit = F.coalesce(*[F.when(F.col("src") == source, F.lit(1 << i)) for i, source in enumerate(heavy)], F.lit(0)).cast("long")
    pages = links.groupBy(F.col("dst").alias("related_id")).agg(F.count(F.lit(1)).alias("in_degree"), F.bit_or(bit).alias("heavy"))
    sizes = bounded_broadcast(restrict_edges(pages.withColumnRenamed("related_id", "dst"), watch, on="dst").select(
        F.col("dst").alias("id"), F.col("in_degree").alias("n"), F.col("heavy").alias("own")))
    shared = F.bit_count(F.col("heavy").bitwiseAND(F.col("own")))

    def best(pairs: DataFrame, common: Column) -> DataFrame:
        scored = pairs.select(F.col("id").alias("watched"), F.col("related_id").alias("id"), common.cast("long").alias("common"), "n", "in_degree")
        return top_k(scored.withColumn("rank", F.col("common") / (F.col("n") + F.col("in_degree") - F.col("common"))), k, group=["watched"])

    others = ~F.col("src").isin(heavy)
    met = watched.where(others).join(links.where(others), "src").where("dst != id").groupBy("id", F.col("dst").alias("related_id")).agg(F.count(F.lit(1)).alias("common"))
    found = best(met.join(sizes, "id").join(pages, "related_id"), F.col("common") + shared)
    if heavy:
        fewest = Window.partitionBy("heavy").orderBy("in_degree", "related_id")
        likely = pages.where("heavy != 0").withColumn("place", F.row_number().over(fewest)).where(F.col("place") <= k + 1)
        only_heavy = sizes.join(likely, (shared > 0) & (F.col("id") != F.col("related_id")))
        # A page found both ways shares more than heavy sources: the larger count is the right one.
        found = found.unionByName(best(only_heavy, shared)).groupBy("watched", "id").agg(F.max("common").alias("common"), F.max("rank").alias("rank"))
        found = top_k(found, k, group=["watched"])
    result = Stored(found.select(F.col("watched").alias("id"), "position", F.col("id").alias("related_id"), "common", F.col("rank").alias("similarity"))).rows
    stored.delete()
    return result
