"""Benchmark decontamination by edit distance.

Edits spread over an item leave some run of its characters whole. From the similarity that counts and the
recall wanted follows how long a run can be relied on; all runs of that length, of every item and every
text, are hashed. Where hashes meet, the item is laid beside the text around: bounds on the edit distance,
computed for many places at once, rule out most, and the rest is aligned exactly.
"""

from __future__ import annotations

from functools import cache
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import BASE, annotated, chosen, scrambled

LEAKS = "leaks array<struct<item_id string, edits int, similarity double>>"
#: Run lengths in use; each costs a pass over the text. Shorter runs than the first are everywhere, and longer
#: ones than the last are rare in an item with an edit in every word.
RUNS = (4, 5, 6, 7, 8)
#: Characters of an item compared in one machine word, and codes that tell characters apart there.
PIECE, CODES = 64, 128


class Settings(NamedTuple):
    """similarity: 1 - edits / item length in characters, from which a passage counts as leaked.

    recall: the chance to find an item that has as many edits as that allows, at random places; with fewer
    edits it is higher, and verbatim copies are always found.
    """

    similarity: float = 0.8
    recall: float = 0.99
    items_at_once: int = 20_000


@cache
def reliable_run(size: int, edits: int, recall: float) -> int:
    """The longest of RUNS that edits at random places leave whole in size characters with chance recall; 0 if none is."""
    for run in reversed(RUNS):
        # Ways to place the edits so that all runs between them are shorter.
        broken = sum((-1) ** j * comb(edits + 1, j) * comb(size - j * run, edits) for j in range((size - edits) // run + 1))
        if size >= run and broken <= (1 - recall) * comb(size, edits):
            return run
    return 0


def runs_hash(codes: np.ndarray, run: int) -> np.ndarray:
    """Hashes of all runs of so many characters."""
    n = max(0, len(codes) - run + 1)
    out = np.zeros(n, np.uint64)
    for i in range(run):
        out *= np.uint64(BASE)
        out += codes[i : i + n]
    return scrambled(out)


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def fewest_edits(item: str, text: str) -> int:
    """The smallest edit distance between item and any part of text, with one bit of an integer for each character."""
    size = len(item)
    where: dict[str, int] = {}
    for i, c in enumerate(item):
        where[c] = where.get(c, 0) | 1 << i
    full, top = (1 << size) - 1, 1 << (size - 1)
    up, down, edits, least = full, 0, size, size
    for c in text:
        same = where.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        same |= down
        rise, fall = down | (full & ~(across | up)), up & across
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(same | rise)), rise & same
        least = min(least, edits)
    return least


def plain(text: str) -> str:
    """Lower case with one blank between words."""
    return " ".join(text.lower().split())


def spaced(c: str) -> bool:
    """Whether c belongs to a word that blanks or punctuation part from the next; Chinese, Japanese and Thai have no such words."""
    return c.isalnum() and not ("\u0e00" <= c <= "\u0eff" or "\u3040" <= c <= "\u30ff" or "\u3400" <= c <= "\u9fff" or c >= "\U00020000")


def bare(text: str) -> str:
    """text without the punctuation around it."""
    word = [i for i, c in enumerate(text) if c.isalnum()]
    return text[word[0] : word[-1] + 1] if word else text


class Items:
    """Hashed runs of benchmark items, to find and align them in texts."""

    def __init__(self, items: list[tuple[str, str]], settings: Settings):
        self.names, self.plain = [i for i, _ in items], [plain(t) for _, t in items]
        self.most = np.array([int(len(t) * (1 - settings.similarity) + 1e-9) for t in self.plain])
        runs = [reliable_run(min(len(t), 500), int(min(len(t), 500) * (1 - settings.similarity) + 1e-9), settings.recall) for t in self.plain]
        self.short = np.array([not run for run in runs])
        starts: dict[int, list] = {}
        for i, run in enumerate(runs):
            if not run:
                self.plain[i], self.most[i] = bare(self.plain[i]), 0
            codes = characters(self.plain[i])
            hashes = runs_hash(codes, run or len(codes))
            starts.setdefault(run or len(codes), []).append((hashes, np.full(len(hashes), i), np.arange(len(hashes))))
        self.runs = {}
        for run, found in starts.items():
            hashes, item, offset = (np.concatenate(x) for x in zip(*found, strict=True))
            order = np.argsort(hashes, kind="stable")
            seen = np.zeros(1 << 22, bool)
            seen[(hashes >> np.uint64(42)).astype(np.int64)] = True
            self.runs[run] = hashes[order], item[order], offset[order], seen
        self.size = np.array([len(t) for t in self.plain])
        self.pieces = -(-self.size // PIECE)
        self.first = np.cumsum(self.pieces) - self.pieces
        # For each piece and code the places where the piece has it, as bits.
        self.where = np.zeros(int(self.pieces.sum()) * CODES, np.uint64)
        for first, text in zip(self.first.tolist(), self.plain, strict=True):
            at = np.arange(len(text))
            np.bitwise_or.at(self.where, (first + at // PIECE) * CODES + characters(text) % CODES, np.uint64(1) << (at % PIECE).astype(np.uint64))

    def possible(self, codes: np.ndarray, item: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Whether each item may stand within 32 characters after start with few enough edits: the fewest edits of its pieces, each for itself, are no more."""
        edits = np.zeros(len(item), np.int64)
        for piece in range(int(self.pieces[item].max(initial=0))):
            open_ = np.flatnonzero((self.pieces[item] > piece) & (edits <= self.most[item]))
            open_ = open_[np.argsort(self.most[item[open_]], kind="stable")]
            for part in (open_[i : i + (1 << 13)] for i in range(0, len(open_), 1 << 13)):
                which, slack = item[part], int(self.most[item[part[-1]]])
                size = np.minimum(self.size[which] - piece * PIECE, PIECE)
                table, last = (self.first[which] + piece) * CODES, (size - 1).astype(np.uint64)
                at = start[part] + piece * PIECE - slack
                up, down = np.full(len(part), np.iinfo(np.uint64).max, np.uint64), np.zeros(len(part), np.uint64)
                now, least = size.copy(), size.copy()
                for step in range(PIECE + 2 * slack + 32):
                    same = self.where[table + codes.take(at + step, mode="clip")]
                    across = (((same & up) + up) ^ up) | same
                    same |= down
                    rise, fall = down | ~(across | up), up & across
                    now += (rise >> last & np.uint64(1)).view(np.int64)
                    now -= (fall >> last & np.uint64(1)).view(np.int64)
                    rise <<= np.uint64(1)
                    fall <<= np.uint64(1)
                    up, down = fall | ~(same | rise), rise & same
                    np.minimum(least, now, out=least)
                edits[part] += least
        return edits <= self.most[item]

    def places(self, text: str, codes: np.ndarray) -> set[tuple[int, int]]:
        """Items and the places in text, in steps of 32 characters, where they may start."""
        out: set[tuple[int, int]] = set()
        small = (codes % CODES).astype(np.int64)
        for run, (known, items, offsets, seen) in self.runs.items():
            hashes = runs_hash(codes, run)
            maybe = np.flatnonzero(seen[(hashes >> np.uint64(42)).astype(np.int64)])
            first, end = (np.searchsorted(known, hashes[maybe], side) for side in ("left", "right"))
            met = np.cumsum(end - first)
            # Some million meetings at a time, however common the runs are.
            for part in np.split(np.arange(len(maybe)), np.flatnonzero(np.diff(met >> 20)) + 1):
                n = (end - first)[part]
                k = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
                item, start = items[k], np.repeat(maybe[part], n) - offsets[k]
                for i, a in zip(item[self.short[item]].tolist(), start[self.short[item]].tolist(), strict=True):
                    b = a + run
                    if not (a and spaced(text[a - 1]) and spaced(text[a]) or b < len(text) and spaced(text[b - 1]) and spaced(text[b])):
                        out.add((i, a >> 5))
                item, start = item[~self.short[item]], start[~self.short[item]]
                # Starts within 32 characters of each other are one alignment; the first may lie before the text.
                both = np.unique(item << 40 | (start >> 5) + (1 << 30))
                item, start = both >> 40, (both & ((1 << 40) - 1)) - (1 << 30)
                good = self.possible(small, item, start << 5)
                out.update(zip(item[good].tolist(), start[good].tolist(), strict=True))
        return out

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """The items in each text, with their fewest edits."""
        lines = [plain(t or "") for t in texts.to_pylist()]
        whole = "\n".join(lines)
        bounds = np.cumsum([0, *(len(t) + 1 for t in lines)])
        found: list[dict[int, int]] = [{} for _ in lines]
        for item, start in sorted(self.places(whole, characters(whole))):
            size, most = len(self.plain[item]), int(self.most[item])
            a, b = max(0, (start << 5) - most), (start << 5) + 32 + size + most
            # The item may lie in any text that the place touches.
            for text in range(int(np.searchsorted(bounds, a, "right")) - 1, min(len(lines), int(np.searchsorted(bounds, b)))):
                if found[text].get(item, most + 1):
                    edits = fewest_edits(self.plain[item], whole[max(a, int(bounds[text])) : min(b, int(bounds[text + 1]) - 1)])
                    if edits <= most:
                        found[text][item] = min(edits, found[text].get(item, edits))
        return [[{"item_id": self.names[i], "edits": e, "similarity": 1 - e / len(self.plain[i])} for i, e in x.items()] for x in found]


def item_groups(benchmark: DataFrame, item: str, text: str, settings: Settings) -> list[list[tuple[str, str]]]:
    """The items with a word in it, at most items_at_once together: each group costs a pass over the texts."""
    rows = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text")).where(F.col("text").rlike("[\\p{L}\\p{N}]")).distinct()
    groups = -(-rows.count() // settings.items_at_once)
    part = F.pmod(F.xxhash64("item", "text"), F.lit(max(1, groups)))
    found = ([(r.item or "", r.text) for r in rows.where(part == i).orderBy("item", "text").collect()] for i in range(groups))
    return [items for items in found if items]


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", settings: Settings = Settings()) -> DataFrame:
    """One row for each text and benchmark item that it holds: key, item_id (as text), edits, similarity.

    Letter case and the width of white space do not matter. Items of few characters, in which edits may leave
    no run whole, are found where they stand word for word, without the punctuation around them. Null and
    empty texts hold nothing; repeated rows give repeated results.
    """
    out = docs.select(key, F.lit(None).cast("string").alias("item_id"), F.lit(0).alias("edits"), F.lit(0.0).alias("similarity")).limit(0)
    for items in item_groups(benchmark, item, "text", settings):
        found = annotated(docs, text, LEAKS, searcher(items, settings), [key])
        out = out.unionByName(found.select(key, F.explode("leaks").alias("leak")).select(key, "leak.*"))
    return out


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", settings: Settings = Settings()) -> DataFrame:
    """The rows whose text holds no benchmark item, with their columns as they are."""
    for items in item_groups(benchmark, item, "text", settings):
        docs = chosen(docs, text, lambda texts, search=searcher(items, settings): [not x for x in search(texts)[0]])
    return docs


def searcher(items: list[tuple[str, str]], settings: Settings):
    """A function from the texts of a slice to their leaks, that prepares the items once a task."""
    ready: list[Items] = []

    def compute(texts: pa.Array) -> list:
        ready or ready.append(Items(items, settings))
        return [ready[0].leaks(texts)]

    return compute
