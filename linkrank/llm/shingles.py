"""Sets of word shingles: how they are made, sketched and compared in full, whatever search brought them together.

A search for similar sets gives pairs that look alike. Sets joined by such pairs are sent to one place, each text
once, and compared there. A group too large for that is dealt out in random parts; the few links between sets of
different parts that are still missing are found by the rarest shingles, of which two similar sets always share one.

settings are those of the search; all have words (of a shingle), percent (of the union that similar sets share),
leaf (sets compared together) and at_once (shingles compared together in a task).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import BASE, annotated, as_bytes, scrambled, shingled, slices, thinned, words_of, written
from linkrank.llm.components import components

TOKENS = 64
#: Places in which shingles are counted to tell rare ones; more shingles than places only blur the order.
SLOTS = 1 << 20
MULTIPLIERS = scrambled(np.arange(1000, 1000 + TOKENS, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text; a text of fewer than n words is one shingle, one without words has none."""
    words = words_of(as_bytes(texts))
    runs, at = shingled(words, n)
    bounds = np.searchsorted(words.text[at], np.arange(len(texts) + 1))
    first = np.searchsorted(words.text, np.arange(len(texts) + 1))
    out = [np.unique(runs[a:b]) for a, b in zip(bounds, bounds[1:], strict=False)]
    for i in np.flatnonzero((np.diff(bounds) == 0) & (np.diff(first) > 0)).tolist():
        whole = np.uint64(first[i + 1] - first[i])
        for h in words.hash[first[i] : first[i + 1]]:
            whole = scrambled(np.array([whole]) * np.uint64(BASE) + h)[0]
        out[i] = np.array([whole])
    return out


def minwise(shingles: np.ndarray) -> bytes | None:
    """The minwise tokens of a set, 16 bits each; equal at one place as often as two sets are similar."""
    if not len(shingles):
        return None
    low = np.full(TOKENS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(low, (shingles[i : i + 1024, None] * MULTIPLIERS).min(axis=0), out=low)
    return (scrambled(low) >> np.uint64(48)).astype(np.uint16).tobytes()


def embedded(docs: DataFrame, key: str, text: str, n: int) -> DataFrame:
    """For every row its key, a hash of its text, the size and hash of its shingle set, and the minwise tokens."""

    def compute(texts: pa.Array) -> list:
        sets = shingle_sets(texts, n)
        sums = np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)
        return [[len(s) for s in sets], scrambled(sums).view(np.int64), [minwise(s) for s in sets]]

    return annotated(docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")), "text", "n_shingles long, set_id long, tokens binary", compute, ["key", "text_hash"])


def first_linked(linked: np.ndarray) -> np.ndarray:
    """For each index of a symmetric matrix the first index that it reaches, itself included."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        if first[i] >= 0:
            continue
        first[i], ahead = i, [i]
        while ahead:
            new = np.flatnonzero(linked[ahead.pop()] & (first < 0))
            first[new] = i
            ahead.extend(new.tolist())
    return first


def parcels(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Groups of indices that hold each pair at least once, and limit shingles at most or two sets."""
    chunks, total = [[]], 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > limit // 2:
            chunks.append([])
            total = 0
        chunks[-1].append(i)
        total += size
    if len(chunks) == 1:
        return [np.array(chunks[0])]
    return [np.array(x + y) for i, x in enumerate(chunks) for y in chunks[:i]]


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share, counted for some millions of matrix cells at a time."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width, out = max(1, (1 << 22) // len(sets)), np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, [start, start + width])
        held = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), np.float32)
        held[owner[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def confirmed(texts: DataFrame, settings) -> DataFrame:
    """Links (a, b) that join the similar sets of each parcel, directly or through others of it; texts has rows (parcel, set_id, text)."""

    def links(ids: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        sizes, named = np.array([len(s) for s in sets]), np.array(ids)
        for part in parcels(sizes, settings.at_once):
            shared, size = shared_shingles([sets[i] for i in part]), sizes[part]
            first = first_linked(100 * shared >= settings.percent * (size[:, None] + size - shared))
            at = np.flatnonzero(first != np.arange(len(part)))
            yield pa.RecordBatch.from_arrays([pa.array(named[part[at]]), pa.array(named[part[first[at]]])], names=["a", "b"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parcel, ids, sets = None, [], []
        for part in slices(batches, "text", 1 << 20):
            for name, key, found in zip(part["parcel"].to_pylist(), part["set_id"].to_pylist(), shingle_sets(part["text"], settings.words), strict=True):
                if name != parcel:
                    if len(ids) > 1:
                        yield from links(ids, sets)
                    parcel, ids, sets = name, [], []
                ids.append(key)
                sets.append(found)
        if len(ids) > 1:
            yield from links(ids, sets)

    return texts.select("parcel", "set_id", "text").repartition("parcel").sortWithinPartitions("parcel").mapInArrow(check, "a long, b long")


def rarest_shared(crowd: DataFrame, settings: Settings) -> DataFrame:
    """Distinct rows (parcel, set_id) that bring together every two similar sets of crowd (set_id, component, text) with different components.

    In any order of all shingles, two similar sets share one among the first of each. The order is by rarity, as
    counted in SLOTS places, so that what a whole crowd has in common comes last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for part in slices(batches, "text"):
            for found in shingle_sets(part["text"], settings.words):
                np.add.at(total, (found % np.uint64(SLOTS)).astype(np.int64), 1)
        # What a task has met once is rare enough; any order of the shingles will do, as long as all tasks share it.
        at = np.flatnonzero(total > 1)
        for i in range(0, len(at), 1 << 16):
            yield pa.RecordBatch.from_arrays([pa.array(at[i : i + (1 << 16)]), pa.array(total[at[i : i + (1 << 16)]])], names=["slot", "n"])

    common = np.ones(SLOTS, np.int32)
    # Each task gives one row for each place it has met, so few texts are counted in few tasks.
    together = crowd.select("text").coalesce(1 + crowd.count() // 10_000)
    for slot, n in together.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1").toLocalIterator():
        common[slot] = min(n, np.iinfo(np.int32).max)

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        percent = settings.percent
        for part in slices(batches, "text"):
            sets = shingle_sets(part["text"], settings.words)
            rare = [s[np.lexsort((s, common[(s % np.uint64(SLOTS)).astype(np.int64)]))][: len(s) + 1 + -percent * len(s) // 100] for s in sets]
            # The smaller of two similar sets shares one of fewer; a group without such a set holds no pair.
            lead = [np.arange(len(x)) <= len(s) + -2 * percent * len(s) // (100 + percent) for x, s in zip(rare, sets, strict=True)]
            which = np.repeat(np.arange(len(sets)), [len(x) for x in rare])
            size = np.array([len(s) for s in sets])[which]
            columns = [np.concatenate(rare).view(np.int64), part["set_id"].to_numpy()[which], part["component"].to_numpy()[which], size, np.concatenate(lead)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["shingle", "set_id", "component", "size", "lead"])

    rows = written(crowd.mapInArrow(first, "shingle long, set_id long, component long, size long, lead boolean"))
    # Named by its members, so that a group that shares many shingles is compared once.
    groups = rows.groupBy("shingle").agg(F.bit_xor(F.xxhash64("set_id")).alias("name"), F.count("*").alias("n"), F.sum("size").alias("total"), F.max("lead").alias("lead"), F.min("component").alias("low"), F.max("component").alias("high"))
    chunks = F.ceil(F.greatest(F.col("n") / settings.leaf, 2 * F.col("total") / settings.at_once)).cast("int")
    groups = written(groups.where("lead AND low < high").select("shingle", "name", F.when((F.col("n") <= settings.leaf) & (F.col("total") <= settings.at_once), 1).otherwise(chunks).alias("chunks")))
    mine = F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("chunks"))
    members = rows.join(groups, "shingle").select("name", "set_id", "chunks", mine.alias("mine")).distinct()
    # Every two chunks of a large group are a parcel.
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return members.withColumn("other", other).select(F.xxhash64("name", F.least("mine", "other"), F.greatest("mine", "other")).alias("parcel"), "set_id")


def linked_groups(docs: DataFrame, sets: DataFrame, near: DataFrame, crowd: DataFrame, settings) -> DataFrame:
    """(id, component) of every set that has a similar one, directly or through others.

    docs: (text_hash, text). sets: (set_id, text_hash, n_shingles). near: pairs (a, b) of sets that look alike.
    crowd: (set_id) of those that may have partners which near does not lead to.
    """
    alike = components(near).select(F.col("id").alias("set_id"), F.col("component").alias("alike"), F.lit(False).alias("crowded"))
    wanted = alike.unionByName(crowd.select("set_id", F.col("set_id").alias("alike"), F.lit(True).alias("crowded"))).groupBy("set_id").agg(F.min("alike").alias("alike"), F.max("crowded").alias("crowded"))
    wanted = written(wanted.join(sets.select("set_id", "text_hash", "n_shingles"), "set_id"))
    large = wanted.groupBy("alike").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total")).where((F.col("n") > settings.leaf) | (F.col("total") > settings.at_once))
    large = written(large.select("alike", F.ceil(F.greatest(F.col("n") / settings.leaf, 2 * F.col("total") / settings.at_once)).alias("parts")))
    part = F.pmod(F.xxhash64("set_id", F.lit(1)), F.coalesce("parts", F.lit(1)))
    placed = wanted.join(large, "alike", "left").select("text_hash", "set_id", F.xxhash64("alike", part).alias("parcel"))
    once = thinned(docs.select("text_hash", "text"), wanted.select("text_hash"), "text_hash", once=True).groupBy("text_hash").agg(F.first("text").alias("text"))
    texts = written(once.join(placed, "text_hash").select("parcel", "set_id", "text"))
    groups = written(components(confirmed(texts, settings)))
    # Sets in one group by now need no more links, unless they may have partners elsewhere.
    open_ = wanted.join(large, "alike", "left").where("crowded OR parts IS NOT NULL").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select("set_id", "alike", "crowded", F.coalesce("component", "set_id").alias("component"))
    open_ = written(open_)
    apart = open_.groupBy("alike").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("crowded").alias("crowded")).where("crowded OR low < high").select("alike")
    rest = open_.join(apart, "alike", "left_semi").select("set_id", "component")
    if rest.isEmpty():
        return groups
    rest = written(texts.select("set_id", "text").join(rest, "set_id"))
    more = confirmed(rarest_shared(rest, settings).join(rest.select("set_id", "text"), "set_id"), settings)
    return components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))


def with_groups(rows: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """rows (key, n_shingles, set_id; null for an empty set) with component_id, the smallest key of their group.

    sets: (set_id, lowest), the smallest key of each. A row without shingles is alone. A null key is never the
    smallest: in a group without another, component_id is null.
    """
    named = sets.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select("set_id", "lowest", F.coalesce("component", "set_id").alias("component"))
    smallest = named.groupBy("component").agg(F.min("lowest").alias("smallest"))
    named = named.join(smallest, "component").select("set_id", "smallest", F.lit(True).alias("grouped"))
    return rows.join(named, "set_id", "left").withColumn("component_id", F.when(F.col("grouped"), F.col("smallest")).otherwise(F.col("key")))
