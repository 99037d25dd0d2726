"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Each distinct shingle set is embedded as a short list of minwise tokens. In each of several independent
trees the sets branch by one such token at a time. Nodes that have become small are compared
exhaustively. In a large node, sets are compared in random blocks: those that nearly equal another set
of their block follow it and leave, and the others branch again, so a crowd of copies shrinks and a
crowd of strangers splits. Sets that look alike within a block are joined by as few pairs as possible, and
compared in full later, each text once, so the rows moved grow with the sets and not with their pairs.

A set that followed another may have further partners in the crowd. The sets of large nodes are therefore
joined once more by their rarest shingles, of which two similar sets always share one; only sets not yet in
one group are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import scrambled, written
from linkrank.llm.shingles import TOKENS, embedded, first_linked, linked_groups, with_groups


class Settings(NamedTuple):
    """percent: of the union that two sets must share to be linked.

    trees: 32 at most. Sets that share 85% meet in the first nodes of a tree with chance 0.72, so ten trees
    miss 3 such pairs in a million; sets that follow another are joined exactly. leaf: sets in a small node.
    maybe: share of equal tokens from which two sets are compared in full, over five standard deviations below
    the threshold. follow: the share from which a set of a large node follows another. at_once: shingles
    compared together in a task.
    """

    words: int = 5
    percent: int = 85
    trees: int = 10
    leaf: int = 256
    maybe: float = 0.6
    follow: float = 0.82
    at_once: int = 1 << 21


def leaders_of(alike: np.ndarray, follow: float) -> list[int]:
    """The sets left when each that nearly equals an earlier leader follows it."""
    leaders: list[int] = []
    for i in range(len(alike)):
        if alike[i, leaders].max(initial=0) < follow:
            leaders.append(i)
    return leaders


def compare(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """For each block of a node: pairs (first, null, set_id) that join the sets which look alike; of large nodes also the leaders (null, node, set_id), which branch again, and the sets that follow them (null, null, set_id)."""
    for batch in batches:
        out: list[list] = [[], [], []]
        for node, members, whole in zip(batch["node"].to_pylist(), batch["members"], batch["whole"].to_pylist(), strict=True):
            ids = members.values.field("set_id").to_numpy()
            # Another order in each node, so that a set has other leaders in other trees.
            order = np.argsort(scrambled(ids.view(np.uint64) ^ np.uint64(node % (1 << 64))))
            tokens = np.frombuffer(b"".join(members.values.field("tokens").to_pylist()), np.uint16).reshape(len(ids), TOKENS)[order]
            ids = ids[order]
            alike = (tokens[:, None] == tokens[None]).sum(axis=2)
            first = first_linked(alike >= settings.maybe * TOKENS)
            near = np.flatnonzero(first != np.arange(len(ids)))
            for column, value in zip(out, (ids[first[near]].tolist(), [None] * len(near), ids[near].tolist()), strict=True):
                column.extend(value)
            if not whole:
                leaders = set(leaders_of(alike, settings.follow * TOKENS))
                for column, value in zip(out, ([None] * len(ids), [node if i in leaders else None for i in range(len(ids))], ids.tolist()), strict=True):
                    column.extend(value)
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in out], names=["first", "node", "set_id"])


def candidates(sets: DataFrame, settings: Settings) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) that join the given sets (set_id, tokens) which share a node and look alike; and (set_id, followed) for the sets of large nodes."""
    # Two tokens open each tree, so that its first nodes are small at any number of sets.
    trees = F.explode(F.transform(F.sequence(F.lit(0), F.lit(settings.trees - 1)), lambda t: F.xxhash64(t, F.substring(F.col("tokens"), 4 * t + 1, F.lit(4)))))
    rows, found, crowded, depth = sets.select(trees.alias("node"), "set_id", "tokens"), [], [], 0
    while True:
        sizes = rows.groupBy("node").count().where("count > 1")
        whole = F.col("count") <= settings.leaf
        blocks = F.ceil(F.col("count") / settings.leaf)
        block = F.when(whole, F.lit(0)).otherwise(F.pmod(F.xxhash64("set_id", "node"), blocks))
        dealt = rows.join(sizes, "node").groupBy("node", block.alias("block"), whole.alias("whole")).agg(F.collect_list(F.struct("set_id", "tokens")).alias("members"))
        out = written(dealt.select("node", "whole", "members").mapInArrow(lambda batches: compare(batches, settings), "first long, node long, set_id long"))
        found.append(out.where("first IS NOT NULL").select(F.col("first").alias("a"), F.col("set_id").alias("b")))
        crowded.append(out.where("first IS NULL").select("set_id", F.col("node").isNull().alias("followed")))
        again = out.where("node IS NOT NULL").select("node", "set_id")
        if again.isEmpty():
            return reduce(DataFrame.unionByName, found).distinct(), reduce(DataFrame.unionByName, crowded).groupBy("set_id").agg(F.max("followed").alias("followed"))
        depth += 1
        place = F.pmod(F.xxhash64("node", F.lit(depth)), F.lit(TOKENS)).cast("int")
        rows = again.join(sets, "set_id").select(F.xxhash64("node", F.substring(F.col("tokens"), 2 * place + 1, F.lit(2))).alias("node"), "set_id", "tokens")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others: (key, n_shingles, component_id, kept).

    component_id is the smallest key of the group, and kept is true for the rows that have that key. Texts
    without words are alone, also from each other. Repeated rows stay repeated; rows with one key and
    different texts are judged each by its text. A null key is never the smallest: in a group without
    another, component_id is null and kept true.
    """
    rows = written(embedded(docs, key, text, settings.words))
    sets = written(rows.where("tokens IS NOT NULL").groupBy("set_id").agg(F.min("key").alias("lowest"), F.min_by("text_hash", F.struct(F.col("key").isNull(), "key", "text_hash")).alias("text_hash"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")))
    near, crowd = candidates(sets.select("set_id", "tokens"), settings)
    crowd = written(crowd)
    if crowd.where("followed").isEmpty():
        crowd = crowd.where("followed")
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"))
    groups = linked_groups(texts, sets, near, crowd.select("set_id"), settings)
    judged = with_groups(rows.withColumn("set_id", F.when(F.col("tokens").isNotNull(), F.col("set_id"))), sets, groups)
    return judged.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("key")).alias("kept"))
