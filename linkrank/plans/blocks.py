"""Links packed into blocks of arrays, for rank updates that move one number per linked page and block.

Pages are dealt to blocks by a scrambled id. The links that leave a block's pages are stored together, sorted by
target, so that an update adds up all that the block sends to a page before it leaves the task. Every update
sends these sums in the same order, hence no ids travel with them: each block knows from the start which of its
pages an incoming sum is for. The number of blocks grows with the links, so a task's arrays stay bounded.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.plans.flood import Stored
from linkrank.session import checkpoint_dir, remove_path

#: Links of a block on average, at most; and links that make a further task worth its start.
MOST_LINKS, FEWEST_LINKS = 16_000_000, 250_000
#: Rows that are packed together before they are dealt to blocks.
DEALT_ROWS = 1 << 20
#: An odd factor spreads ids over all 64-bit numbers; its inverse leads back.
SPREAD = 0x9E3779B97F4A7C15
BACK = pow(SPREAD, -1, 1 << 64)


def scrambled(ids: np.ndarray) -> np.ndarray:
    """Another 64-bit number for each id, whose order is that of the blocks."""
    return ids.view(np.uint64) * np.uint64(SPREAD)


def unscrambled(marks: np.ndarray) -> np.ndarray:
    return (marks * np.uint64(BACK)).view(np.int64)


def block_of(marks: np.ndarray, blocks: int) -> np.ndarray:
    """The place in the list of blocks of each scrambled id; it never falls as the marks rise."""
    return ((marks >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def block_names(spark: SparkSession, count: int) -> list[int]:
    """Names for ``count`` blocks whose hashes differ modulo ``count``, so that each task gets one block."""
    dealt = spark.range(0, 40 * count, 1, 1).groupBy(F.pmod(F.hash("id"), F.lit(count)).alias("task")).agg(F.min("id").alias("name"))
    return [r.name for r in dealt.orderBy("task").collect()]


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The arrays in a binary column as one."""
    return np.concatenate([np.empty(0, kind), *(np.frombuffer(v.as_buffer(), kind) for v in column if v.is_valid)])


def only(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The array in a binary column of one row."""
    return np.frombuffer(column[0].as_buffer(), kind)


def dealt(rows: DataFrame, by: str, names: list[int]) -> DataFrame:
    """Numeric ``rows`` packed into arrays and dealt to the block of the id in ``by``: ``(block, <each column as binary>)``."""
    columns = rows.columns

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def packed() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            values = {c: table[c].to_numpy() for c in columns}
            at = block_of(scrambled(values[by]), len(names))
            order = np.argsort(at, kind="stable")
            ends = np.cumsum(np.bincount(at, minlength=len(names)))
            parts = {c: np.split(v[order], ends[:-1]) for c, v in values.items()}
            full = np.flatnonzero(np.diff(ends, prepend=0))
            return pa.RecordBatch.from_pydict({"block": pa.array([names[i] for i in full], pa.int64()), **{
                c: pa.array([p[i].tobytes() for i in full], pa.binary()) for c, p in parts.items()}})

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= DEALT_ROWS:
                yield packed()
                held, count = [], 0
        if count:
            yield packed()

    return rows.mapInArrow(deal, "block long, " + ", ".join(f"`{c}` binary" for c in columns))


class Blocks:
    """Rows written to a new folder, bucketed by block: joined by block, they stay where they are.

    Buckets need a table name, which lasts until :meth:`forget`.
    """

    def __init__(self, rows: DataFrame, count: int, path: str | None = None):
        self.spark, self.schema = rows.sparkSession, rows.schema
        self.path = path or os.path.join(checkpoint_dir(self.spark), f"blocks-{uuid.uuid4().hex}")
        self.name = f"linkrank_blocks_{uuid.uuid4().hex}"
        rows.write.mode("overwrite").option("path", self.path).option("compression", "uncompressed").bucketBy(count, "block").saveAsTable(self.name)

    @property
    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def forget(self, delete: bool = True) -> None:
        """Drop the table name, and the files too if ``delete``."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
        if delete:
            remove_path(self.spark, self.path)


def packed_links(names: list[int]):
    """A function that sorts the links of one block by target and adds each target's place among the block's sources."""
    def pack(links: pa.Table) -> pa.Table:
        block = links["block"][0].as_py()
        sources, at, degrees = np.unique(scrambled(joined(links["src"], np.int64)), return_inverse=True, return_counts=True)
        targets = scrambled(joined(links["dst"], np.int64))
        order = np.argsort(targets, kind="stable")
        targets, at = targets[order], at.astype(np.int32)[order]
        starts = np.flatnonzero(np.r_[True, targets[1:] != targets[:-1]])
        targets, counts = targets[starts], np.diff(np.r_[starts, len(targets)])
        ends = np.searchsorted(block_of(targets, len(names)), np.arange(len(names) + 1))
        out = []
        for to, first, last in zip(names, ends, ends[1:]):
            if first == last and to != block:
                continue
            start = starts[first:last]
            links_at = at[start[0]:start[-1] + counts[last - 1]] if first < last else at[:0]
            own = to == block
            out.append({"block": block, "target_block": to, "at": links_at.tobytes(), "starts": (start - (start[0] if first < last else 0)).astype(np.int32).tobytes(),
                        "targets": targets[first:last].tobytes(), "counts": counts[first:last].tobytes(),
                        "sources": sources.tobytes() if own else None, "degrees": degrees.tobytes() if own else None})
        return pa.Table.from_pylist(out, LINKS)

    return pack


LINKS = pa.schema([("block", pa.int64()), ("target_block", pa.int64()), *((c, pa.binary()) for c in ("at", "starts", "targets", "counts", "sources", "degrees"))])
PLACES = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("marks", "out_degree", "in_degree", "places", "senders", "lengths"))])
PLACES_DDL = "block long, marks binary, out_degree binary, in_degree binary, places binary, senders binary, lengths binary"


def placed_targets(arriving: pa.Table) -> pa.Table:
    """All pages of one block, those with links first, and the page that each incoming sum is for."""
    arriving = arriving.sort_by("source_block")
    sources, targets = joined(arriving["sources"], np.uint64), joined(arriving["targets"], np.uint64)
    marks = np.concatenate([sources, np.setdiff1d(targets, sources)])
    order = np.argsort(marks)
    places = order[np.searchsorted(marks, targets, sorter=order)]
    into = np.bincount(places, joined(arriving["counts"], np.int64), len(marks)).astype(np.int64)
    out = np.zeros(len(marks), np.int64)
    out[:len(sources)] = joined(arriving["degrees"], np.int64)
    lengths = np.array([len(t.as_buffer()) // 8 for t in arriving["targets"]], np.int64)
    row = {"block": arriving["block"][0].as_py(), "marks": marks.tobytes(), "out_degree": out.tobytes(), "in_degree": into.tobytes(), "places": places.astype(np.int32).tobytes(),
           "senders": arriving["source_block"].to_numpy().tobytes(), "lengths": lengths.tobytes()}
    return pa.Table.from_pylist([row], PLACES)


def unpacked(blocks: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row a page from ``blocks(marks, <columns>)``: its id and the columns, whose types are given."""
    kinds = {"long": np.int64, "double": np.float64}

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                arrays = {"id": unscrambled(np.frombuffer(batch["marks"][i].as_buffer(), np.uint64))}
                arrays |= {c: np.frombuffer(batch[c][i].as_buffer(), kinds[t]) for c, t in columns.items()}
                yield pa.RecordBatch.from_pydict(arrays)

    return blocks.select("marks", *columns).mapInArrow(unpack, "id long, " + ", ".join(f"{c} {t}" for c, t in columns.items()))


@dataclass
class LinkBlocks:
    """A graph's links in blocks, ready for any number of ranking runs."""

    names: list[int]
    links: Blocks       # (block, target_block, at, starts, ...): what each block sends where
    places: Blocks      # (block, marks, out_degree, in_degree, places, ...): the pages of each block
    nodes: DataFrame    # (id, out_degree, in_degree)

    group = None
    keys = ()

    def release(self) -> None:
        """Delete the stored blocks; ranks computed from them stay."""
        self.links.forget()
        self.places.forget()


def pack_links(edges: DataFrame, blocks: int | None = None, most_links: int = MOST_LINKS) -> LinkBlocks:
    """Pack ``edges(src, dst)`` with whole-number ids into blocks; repeated links count each time."""
    spark = edges.sparkSession
    if blocks is None:
        links = edges.count()
        tasks, blocks = spark.sparkContext.defaultParallelism, math.ceil(links / most_links)
        # More blocks than tasks run in full rounds of tasks.
        blocks = max(1, min(tasks, links // FEWEST_LINKS)) if blocks <= tasks else math.ceil(blocks / tasks) * tasks
    names = block_names(spark, blocks)
    ends = edges.select(F.col("src").cast("long"), F.col("dst").cast("long"))
    packed = dealt(ends, "src", names).repartition(blocks, "block").groupBy("block").applyInArrow(
        packed_links(names), "block long, target_block long, at binary, starts binary, targets binary, counts binary, sources binary, degrees binary")
    stored = Blocks(packed, blocks)
    arriving = stored.rows.select(F.col("target_block").alias("block"), F.col("block").alias("source_block"), "targets", "counts", "sources", "degrees")
    places = Blocks(arriving.repartition(blocks, "block").groupBy("block").applyInArrow(
        placed_targets, PLACES_DDL), blocks)
    return LinkBlocks(names, stored, places, unpacked(places.rows, {"out_degree": "long", "in_degree": "long"}))


def told_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The labels of a block's pages for the block itself, and those of the linked ones for each block that links to them."""
    for batch in batches:
        for i in range(batch.num_rows):
            block, label = batch["block"][i].as_py(), np.frombuffer(batch["label"][i].as_buffer(), np.int64)
            places, senders, lengths = (np.frombuffer(batch[c][i].as_buffer(), k) for c, k in (("places", np.int32), ("senders", np.int64), ("lengths", np.int64)))
            yield pa.RecordBatch.from_pylist([{"block": block, "target_block": None, "label": label.tobytes()}], TOLD)
            for sender, of in zip(senders.tolist(), np.split(places, np.cumsum(lengths)[:-1])):
                yield pa.RecordBatch.from_pylist([{"block": sender, "target_block": block, "label": label[of].tobytes()}], TOLD)


TOLD = pa.schema([("block", pa.int64()), ("target_block", pa.int64()), ("label", pa.binary())])
KEPT = pa.schema([*LINKS, ("kept", pa.binary())])


def kept_links(keep: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """A function that drops links of one block by the labels of their ends, and marks the targets that are still linked."""
    def drop(links: pa.Table, told: pa.Table) -> pa.Table:
        labels = {to.as_py(): np.frombuffer(label.as_buffer(), np.int64) for to, label in zip(told["target_block"], told["label"])}
        out, degrees = [], np.zeros(len(labels[None]), np.int64)
        for row in range(links.num_rows):
            at, starts, targets, counts = (np.frombuffer(links[c][row].as_buffer(), k) for c, k in (
                ("at", np.int32), ("starts", np.int32), ("targets", np.uint64), ("counts", np.int64)))
            to = links["target_block"][row].as_py()
            if len(at):
                stays = keep(labels[None][at], np.repeat(labels[to], counts))
                at, counts = at[stays], np.add.reduceat(stays, starts, dtype=np.int64)
            kept = counts > 0
            targets, counts = targets[kept], counts[kept]
            degrees += np.bincount(at, minlength=len(degrees))
            out.append({"block": links["block"][row].as_py(), "target_block": to, "at": at.tobytes(), "starts": (np.cumsum(counts) - counts).astype(np.int32).tobytes(),
                        "targets": targets.tobytes(), "counts": counts.tobytes(), "sources": links["sources"][row].as_py(), "kept": kept.tobytes()})
        for row in out:
            row["degrees"] = degrees.tobytes() if row["block"] == row["target_block"] else None
        return pa.Table.from_pylist(out, KEPT)

    return drop


def kept_places(pages: pa.Table, arriving: pa.Table) -> pa.Table:
    """The pages of one block, with the degrees and incoming sums that are left."""
    arriving = arriving.sort_by("source_block")
    kept, degrees = joined(arriving["kept"], bool), joined(arriving["degrees"], np.int64)
    places, size = only(pages["places"], np.int32)[kept], len(only(pages["marks"], np.uint64))
    row = {"block": pages["block"][0].as_py(), "marks": pages["marks"][0].as_py(), "out_degree": np.r_[degrees, np.zeros(size - len(degrees), np.int64)].tobytes(),
           "in_degree": np.bincount(places, joined(arriving["counts"], np.int64), size).astype(np.int64).tobytes(), "places": places.tobytes(),
           "senders": arriving["source_block"].to_numpy().tobytes(), "lengths": np.array([len(c.as_buffer()) // 8 for c in arriving["counts"]], np.int64).tobytes()}
    return pa.Table.from_pylist([row], PLACES)


def restricted(layout: LinkBlocks, labels: DataFrame, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> LinkBlocks:
    """The links for which ``keep(<labels of their sources>, <labels of their targets>)`` holds; all pages stay.

    ``labels(block, label)`` holds a whole number for each page, in the order of ``layout.places``. Links are dropped where
    they are stored: only a label for each linked page and block is shuffled, and whether that page is still linked.
    """
    count = len(layout.names)
    told = layout.places.rows.select("block", "places", "senders", "lengths").join(labels.hint("merge"), "block").select(
        "block", "label", "places", "senders", "lengths").mapInArrow(told_labels, "block long, target_block long, label binary")
    links = Blocks(layout.links.rows.groupBy("block").cogroup(told.repartition(count, "block").groupBy("block")).applyInArrow(
        kept_links(keep), "block long, target_block long, at binary, starts binary, targets binary, counts binary, sources binary, degrees binary, kept binary"), count)
    arriving = links.rows.select(F.col("target_block").alias("block"), F.col("block").alias("source_block"), "kept", "counts", "degrees")
    places = Blocks(layout.places.rows.groupBy("block").cogroup(arriving.repartition(count, "block").groupBy("block")).applyInArrow(kept_places, PLACES_DDL), count)
    return LinkBlocks(layout.names, links, places, unpacked(places.rows, {"out_degree": "long", "in_degree": "long"}))


STATE = pa.schema([("block", pa.int64()), *((c, pa.binary()) for c in ("marks", "rank", "base", "w"))])


def packed_state(pages: pa.Table, state: pa.Table) -> pa.Table:
    """The state of one block's pages in the order of its links; pages without a link follow."""
    known = only(pages["marks"], np.uint64) if pages.num_rows else np.empty(0, np.uint64)
    marks = scrambled(joined(state["id"], np.int64))
    every = np.concatenate([known, np.setdiff1d(marks, known)])
    order = np.argsort(marks)
    order = order[np.searchsorted(marks, every, sorter=order)]
    row = {"block": (pages if pages.num_rows else state)["block"][0].as_py(), "marks": every.tobytes()}
    row |= {c: joined(state[c], np.float64)[order].tobytes() for c in ("rank", "base", "w")}
    return pa.Table.from_pylist([row], STATE)


def pack_state(layout: LinkBlocks, state: DataFrame, path: str | None = None) -> Blocks:
    """``state(id, rank, base, w)`` of at least all linked pages, packed to go with ``layout``."""
    count = len(layout.names)
    rows = dealt(state.select("id", "rank", "base", F.coalesce("w", F.lit(0.0)).alias("w")), "id", layout.names)
    return Blocks(layout.places.rows.select("block", "marks").groupBy("block").cogroup(rows.repartition(count, "block").groupBy("block")).applyInArrow(
        packed_state, "block long, marks binary, rank binary, base binary, w binary"), count, path)


def sent_sums(links: pa.Table, state: pa.Table) -> pa.Table:
    """What the pages of one block pass on: a sum for each linked page, in the order its block expects."""
    shares = only(state["rank"], np.float64) * only(state["w"], np.float64)
    out = []
    for i in range(links.num_rows):
        at, starts = (np.frombuffer(links[c][i].as_buffer(), k) for c, k in (("at", np.int32), ("starts", np.int32)))
        if len(at):
            out.append({"block": links["target_block"][i].as_py(), "source_block": links["block"][i].as_py(), "sums": np.add.reduceat(shares[at], starts).tobytes()})
    return pa.Table.from_pylist(out, SUMS)


SUMS = pa.schema([("block", pa.int64()), ("source_block", pa.int64()), ("sums", pa.binary())])
RANKS = pa.schema([("block", pa.int64()), ("rank", pa.binary()), ("largest", pa.float64()), ("total", pa.float64())])


def new_ranks(state: pa.Table, sums: pa.Table) -> pa.Table:
    """The next ranks of one block's pages, and the largest and total change."""
    old = only(state["rank"], np.float64)
    rank = only(state["base"], np.float64)
    if sums.num_rows:
        rank = rank + np.bincount(only(state["places"], np.int32), joined(sums.sort_by("source_block")["sums"], np.float64), len(old))
    change = np.abs(rank - old)
    return pa.Table.from_pylist([{"block": state["block"][0].as_py(), "rank": rank.tobytes(), "largest": change.max(), "total": change.sum()}], RANKS)


def arriving_sums(layout: LinkBlocks, start: DataFrame, ranks: DataFrame) -> DataFrame:
    """What all pages pass on of the packed ``ranks(block, rank)``, dealt to the blocks of the linked pages."""
    sending = start.select("block", "w").join(ranks, "block")
    sums = layout.links.rows.select("block", "target_block", "at", "starts").groupBy("block").cogroup(sending.groupBy("block")).applyInArrow(
        sent_sums, "block long, source_block long, sums binary")
    return sums.repartition(len(layout.names), "block")


def next_ranks(layout: LinkBlocks, start: DataFrame, ranks: DataFrame) -> DataFrame:
    """One update of the packed ``ranks(block, rank)``: ``(block, rank, largest, total)``. Only the sums are shuffled."""
    ranks = ranks.select("block", "rank").hint("merge")
    places = layout.places.rows.select("block", "places").hint("merge")
    state = start.select("block", "base").join(ranks, "block").join(places, "block", "left")
    return state.groupBy("block").cogroup(arriving_sums(layout, start, ranks).groupBy("block")).applyInArrow(
        new_ranks, "block long, rank binary, largest double, total double")


def next_changes(layout: LinkBlocks, start: DataFrame, changes: DataFrame, damping: dict[str, float], first: bool) -> DataFrame:
    """Pass the undamped changes in ``changes(block, rank, <ranks>)`` on, and add them to each column of ranks times its ``damping``.

    In the ``first`` update, ``rank`` holds the start ranks. Returns ``(block, rank, <ranks>, largest)``.
    """
    schema = pa.schema([("block", pa.int64()), ("rank", pa.binary()), *((c, pa.binary()) for c in damping), ("largest", pa.float64())])

    def add(state: pa.Table, sums: pa.Table) -> pa.Table:
        old = only(state["rank"], np.float64)
        change = -old if first else np.zeros(len(old))
        if sums.num_rows:
            change += np.bincount(only(state["places"], np.int32), joined(sums.sort_by("source_block")["sums"], np.float64), len(old))
        ranks = {c: (only(state[c], np.float64) + factor * change).tobytes() for c, factor in damping.items()}
        return pa.Table.from_pylist([{"block": state["block"][0].as_py(), "rank": change.tobytes(), **ranks, "largest": np.abs(change).max()}], schema)

    state = changes.select("block", "rank", *damping).join(layout.places.rows.select("block", "places").hint("merge"), "block", "left")
    return state.groupBy("block").cogroup(arriving_sums(layout, start, changes.select("block", "rank").hint("merge")).groupBy("block")).applyInArrow(
        add, ", ".join(["block long, rank binary", *(f"{c} binary" for c in damping), "largest double"]))


def ranks_by_page(start: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(id, rank)`` of packed ranks, written once."""
    return Stored(unpacked(start.select("block", "marks").join(ranks.select("block", "rank").hint("merge"), "block"), {"rank": "double"})).rows
