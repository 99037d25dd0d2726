"""What quality filters remove, and how much of it others would have removed, in every order they may run in.

A document matters only by the set of filters that it fails, its mask. Each mask stands for one big integer,
whose fields hold what becomes of such a document at every step of every order. The integers of a part of the
corpus are added up, and the sum is unpacked into counts: no order is ever run.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import CASED_VALUES, annotated, as_bytes, scrambled, words_of, written

#: Too short, repetitive, shouting, full of symbols, and a copy of another document.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = tuple("".join(order) for order in permutations(FILTERS))
OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
#: Bits of a field. Counts of documents stay far below 2**63, so no field runs over into the next.
FIELD = 64
CAPITAL, SYMBOL = np.zeros(256, bool), np.zeros(256, bool)
CAPITAL[65:91] = True
SYMBOL[list(b"#$%&*|")] = True
RESULT = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


class Settings(NamedTuple):
    """A text fails with fewer words than words, a smaller percentage of distinct ones than distinct, or a larger one of capitals than capitals."""

    words: int = 50
    distinct: int = 65
    capitals: int = 5


def failed(texts: pa.Array, settings: Settings) -> np.ndarray:
    """The filters that each text fails by itself, as bits in the order of FILTERS."""
    data = as_bytes(texts)
    words = words_of(data, CASED_VALUES)
    count = np.bincount(words.text, minlength=len(texts))
    _, first = np.unique(words.hash ^ scrambled(words.text.astype(np.uint64) + np.uint64(1)), return_index=True)
    distinct = np.bincount(words.text[first], minlength=len(texts))

    def held(which: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(which))[data.bounds])

    characters = held((data.data & 0xC0) != 0x80)
    fails = [count < settings.words, 100 * distinct < settings.distinct * count, 100 * held(CAPITAL[data.data]) > settings.capitals * characters, held(SYMBOL[data.data]) > 0]
    return sum(f.astype(np.int32) << i for i, f in enumerate(fails))


@cache
def packed_outcomes(mask: int) -> int:
    """One integer with a field for each of OUTCOMES at each step of each order: 1 where it befalls a document with this mask."""
    out, at = 0, 0
    for order in ORDERS:
        gone = False
        for letter in order:
            bit = 1 << FILTERS.index(letter)
            fails = bool(mask & bit)
            for happens in (not gone and not fails, not gone and fails, gone and fails, mask == bit):
                out |= happens << at
                at += FIELD
            gone |= fails
    return out


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum of packed outcomes, as counts by (order, step, outcome)."""
    shape = len(ORDERS), len(FILTERS), len(OUTCOMES)
    return np.frombuffer(total.to_bytes(np.prod(shape) * FIELD // 8, "little"), np.int64).reshape(shape)


def part_report(masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part; masks has a row for each mask and kind of label, with the number of documents."""

    def summed(rows: pd.DataFrame) -> np.ndarray:
        return unpacked(sum(packed_outcomes(m) * n for m, n in zip(rows["mask"].tolist(), rows["n"].tolist(), strict=True)))

    counts, removed = summed(masks), OUTCOMES.index("removed")
    letters = np.array([list(order) for order in ORDERS])
    everywhere = {f: int(counts[..., removed][letters == f].sum()) for f in FILTERS}
    out = {"part": masks["part"].iloc[0], "filter_order": np.repeat(ORDERS, len(FILTERS)), "step": np.tile(np.arange(1, len(FILTERS) + 1), len(ORDERS))}
    out |= {name: counts[..., i].ravel() for i, name in enumerate(OUTCOMES)}
    out |= {name: summed(masks[masks[label]])[..., removed].ravel() for name, label in (("good_lost", "good"), ("toxic_lost", "toxic"))}
    return pd.DataFrame(out | {"shapley": [everywhere[f] for f in letters.ravel()]})


def mask_counts(docs: DataFrame, labels: DataFrame, key: str, text: str, part: str, settings: Settings) -> DataFrame:
    """(part, mask, good, toxic, n): numbers of documents by what they fail and how they are labelled."""
    plain = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), plain.alias("text"), F.unhex(F.md5(plain.cast("binary"))).alias("copy"))
    judged = annotated(texts, "text", "mask int", lambda t: [failed(t, settings)], ["key", "part", "copy"])
    judged = written(judged.groupBy("copy", "key", "part", "mask").agg(F.count("*").alias("n")))
    marks = labels.groupBy(key).agg(F.max(F.col("quality").eqNullSafe(1)).alias("good"), F.max(F.col("toxic").eqNullSafe(1)).alias("toxic")).withColumnRenamed(key, "key")
    no = F.lit(False)
    # Rows without a key have no label, and would all meet in one task of the join.
    labelled = judged.where("key IS NOT NULL").join(marks, "key", "left").withColumns({c: F.coalesce(c, no) for c in ("good", "toxic")})
    labelled = written(labelled.unionByName(judged.where("key IS NULL").withColumns({"good": no, "toxic": no})))
    # All are counted as copies, then the rows with the smallest key of each text are moved to the originals.
    cells = labelled.groupBy("copy", "key").agg(F.first("mask").alias("mask"), F.collect_list(F.struct("part", "good", "toxic", "n")).alias("cells"))
    first = cells.groupBy("copy").agg(F.min_by(F.struct("mask", "cells"), F.struct(F.col("key").isNull(), "key")).alias("first"))
    first = first.select("first.mask", F.explode("first.cells").alias("cell")).select("mask", "cell.*")
    copies = labelled.unionByName(first.withColumn("n", -F.col("n")), allowMissingColumns=True).withColumn("mask", F.col("mask").bitwiseOR(COPY))
    return copies.select(*first.columns).unionByName(first).groupBy("part", "mask", "good", "toxic").agg(F.sum("n").alias("n")).where("n > 0")


def audit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source", settings: Settings = Settings()) -> DataFrame:
    """One row for each part of docs, order of the five filters and step in it, with counts of documents.

    kept: not removed up to this step; removed: here; redundant: failing this filter, but removed before;
    unique_fails: failing no other filter; good_lost and toxic_lost: removed here, with quality or toxic 1 in
    labels (key, quality, toxic); shapley: removed by this filter, summed over all orders.

    A document fails E if a smaller key has the same text in any part. Null texts and parts count as empty. A
    null key is larger than all others and has no label; of repeated keys each row counts, and none is the copy
    of another. A key labelled several times is good, or toxic, if any of its labels says so. No documents
    give no rows.
    """
    return mask_counts(docs, labels, key, text, part, settings).groupBy("part").applyInPandas(part_report, RESULT)
