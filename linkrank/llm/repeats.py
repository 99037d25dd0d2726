"""Removal of long repeated byte strings, by hashes of phrases.

Texts are parsed at anchors that depend on nearby bytes alone, so equal strings are cut alike wherever
they stand. That makes a text a short sequence of phrases. Places are grouped by the hash of the phrase
that starts there, and those that are not alone once more by the next phrase; no suffix is sorted. Only
places that share both phrases are compared by strings of the full length, by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import CASED_VALUES, Bytes, as_bytes, prefix_sums, slices, spans_hash, thinned, written

#: Bytes that are hashed to choose anchors, and phrases in which all suffixes of an interval agree.
GRAM, DEPTH = 16, 2


class Suffixes(NamedTuple):
    """For each anchor: its text, the string starts (first to last, in its text) that it is the anchor of, two phrases, and a hash of all bytes that those strings cover."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    phrases: list[np.ndarray]
    around: np.ndarray


def anchors(data: np.ndarray, sums: np.ndarray, width: int) -> np.ndarray:
    """For each byte the place of the smallest gram among the width grams from there on, the first if several are."""
    n = len(data)
    at = np.arange(n, dtype=np.uint64)
    grams = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    ends = np.minimum(np.arange(n) + GRAM, n)
    grams[:n] = spans_hash(sums, np.arange(n), ends) >> np.uint64(32) << np.uint64(32) | at
    rows = grams.reshape(-1, width)
    left = np.minimum.accumulate(rows, axis=1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(right[:n], left[width - 1 : n + width - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def suffixes_of(texts: Bytes, length: int) -> Suffixes:
    """All anchored suffixes of some texts from which a string of the given length starts.

    Every such string holds its anchor and the next DEPTH anchors, chosen by bytes within the string.
    """
    data, bounds = texts
    width = (length + 1 - GRAM) // (DEPTH + 1)
    sums = prefix_sums(data, CASED_VALUES)
    place = anchors(data, sums, width)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    # Starts whose grams all lie in their text, and the runs of them with one anchor.
    sound = np.flatnonzero(left >= width + GRAM - 1)
    runs = np.flatnonzero(np.append(True, (np.diff(place[sound]) != 0) | (np.diff(sound) != 1))) if len(sound) else sound
    first, last = sound[runs], sound[np.append(runs[1:], len(sound)) - 1] if len(sound) else sound
    anchor = place[first]
    last = np.minimum(last, first + left[first] - length)
    use = np.flatnonzero(last >= first)
    text = np.searchsorted(bounds, first[use], "right") - 1
    phrases = [spans_hash(sums, anchor[use + i], anchor[use + i + 1]) for i in range(DEPTH)]
    return Suffixes(text, first[use] - bounds[text], last[use] - bounds[text], phrases, spans_hash(sums, first[use], last[use] + length))


def merged_blocks(docs: DataFrame, length: int) -> DataFrame:
    """The suffixes (row, first, last, around) of docs (row, text) that share DEPTH phrases with another, and their block."""
    names = [f"phrase{i}" for i in range(DEPTH)]

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            s = suffixes_of(as_bytes(part["text"]), length)
            columns = [part["row"].to_numpy()[s.text], s.first.astype(np.int32), s.last.astype(np.int32), s.around.view(np.int64), *(p.view(np.int64) for p in s.phrases)]
            yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names=["row", "first", "last", "around", *names])

    live = docs.mapInArrow(shard, "row long, first int, last int, around long, " + ", ".join(f"{n} long" for n in names)).withColumn("block", F.lit(0).cast("long"))
    for name in names:
        live = live.withColumn("block", F.xxhash64("block", name)).drop(name)
        # Written first, so that the join deals both sides anew and can split a block that many suffixes share.
        shared = written(live.groupBy("block").count().where("count > 1").select("block"))
        live = written(live.join(shared, "block"))
    return live


def repeated_starts(docs: DataFrame, live: DataFrame, length: int, at_once: int) -> DataFrame:
    """(row, starts): runs (from, to) of the places in each text where a repeated string of the length starts.

    Suffixes that agree in all bytes around repeat all their strings. Where a block has several variants, one of
    each is compared string by string; blocks of more than at_once variants are dealt out by string.
    """
    variants = written(live.groupBy("block", "around").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one")))
    mixed = variants.groupBy("block").agg(F.count("*").alias("variants")).where("variants > 1").withColumn("parts", F.ceil(F.col("variants") / at_once).cast("int"))
    open_ = variants.join(mixed, "block").select("one.row", F.struct("block", "around", "one.first", "one.last", "parts").alias("v")).groupBy("row").agg(F.collect_list("v").alias("variants"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            out: list[list] = [[], [], [], [], []]
            for text, found in zip(part["text"].to_pylist(), part["variants"].to_pylist(), strict=True):
                sums = prefix_sums(np.frombuffer(text.encode(), np.uint8), CASED_VALUES)
                for v in found:
                    at = np.arange(v["first"], v["last"] + 1)
                    hashes = spans_hash(sums, at, at + length)
                    for p in range(v["parts"]):
                        mine = np.flatnonzero(hashes % np.uint64(v["parts"]) == p) if v["parts"] > 1 else at - v["first"]
                        for column, x in zip(out, (v["block"], p, v["around"], mine.astype(np.int32).tobytes(), hashes[mine].tobytes()), strict=True):
                            column.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["block", "part", "around", "places", "hashes"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list] = [[], [], []]
            for block, members in zip(batch["block"].to_pylist(), batch["members"].to_pylist(), strict=True):
                places = [np.frombuffer(m["places"], np.int32) for m in members]
                _, which, n = np.unique(np.concatenate([np.frombuffer(m["hashes"], np.uint64) for m in members]), return_inverse=True, return_counts=True)
                for m, at, again in zip(members, places, np.split(n[which] > 1, np.cumsum([len(p) for p in places])[:-1]), strict=True):
                    at = at[again]
                    if len(at):
                        cut = np.flatnonzero(np.diff(at) != 1)
                        for column, x in zip(out, (block, m["around"], [{"from": int(a), "to": int(b)} for a, b in zip(at[np.append(0, cut + 1)], at[np.append(cut, len(at) - 1)], strict=True)]), strict=True):
                            column.append(x)
            yield pa.RecordBatch.from_arrays([pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())])))], names=["block", "around", "runs"])

    texts = thinned(docs, open_).join(open_, "row")
    hashed = texts.select("text", "variants").mapInArrow(strings, "block long, part int, around long, places binary, hashes binary")
    partly = hashed.groupBy("block", "part").agg(F.collect_list(F.struct("around", "places", "hashes")).alias("members")).select("block", "members").mapInArrow(meet, "block long, around long, runs array<struct<`from`:int, `to`:int>>")
    partly = partly.join(variants.where("n > 1").select("block", "around"), ["block", "around"], "left_anti")
    wholly = variants.where("n > 1").select("block", "around", F.array(F.struct(F.lit(0).alias("from"), (F.col("one.last") - F.col("one.first")).alias("to"))).alias("runs"))
    runs = live.join(wholly.unionByName(partly), ["block", "around"]).select("row", "first", F.explode("runs").alias("r"))
    return written(runs.groupBy("row").agg(F.collect_set(F.struct((F.col("first") + F.col("r.from")).alias("from"), (F.col("first") + F.col("r.to")).alias("to"))).alias("starts")))


def cut(text: bytes, starts: list[dict], length: int) -> tuple[list[dict], str]:
    """The maximal byte spans that the repeated strings cover, and the hash of the bytes left."""
    spans: list[dict] = []
    for s in sorted(starts, key=lambda s: s["from"]):
        if spans and s["from"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], s["to"] + length)
        else:
            spans.append({"start": s["from"], "end": s["to"] + length})
    edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
    return spans, hashlib.sha256(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))).hexdigest()


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, at_once: int = 4096) -> DataFrame:
    """Find each byte covered by a string of length bytes that also starts elsewhere, in any text.

    Returns for each row key, n_bytes, n_removed, n_spans, kept_sha256 of the remaining bytes joined, and spans
    (start, end) of the removed bytes. Texts are UTF-8 bytes; null counts as empty. Repeated rows are copies
    of each other, so all of them lose what they share.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text")).withColumn("row", F.xxhash64("key", "text"))
    texts = rows.select("row", "text")
    starts = repeated_starts(texts, merged_blocks(texts, length), length, at_once)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            done = [cut(t.encode(), s, length) for t, s in zip(part["text"].to_pylist(), part["starts"].to_pylist(), strict=True)]
            spans = pa.array([d[0] for d in done], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([part["row"], spans, pa.array([d[1] for d in done], pa.string())], names=["row", "spans", "kept"])

    changed = thinned(texts, starts).join(starts, "row").mapInArrow(remove, "row long, spans array<struct<start:int, end:int>>, kept string").dropDuplicates(["row"])
    whole = rows.select("key", "row", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2(F.col("text").cast("binary"), 256).alias("whole"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return whole.join(changed, "row", "left").select(
        F.col("key").alias(key), "n_bytes", F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"), F.coalesce(F.size("spans"), F.lit(0)).cast("long").alias("n_spans"), F.coalesce("kept", "whole").alias("kept_sha256"), "spans")
