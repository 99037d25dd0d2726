"""Packing tokenised documents into fixed-length training sequences, in order.

Documents are laid end to end, and dynamic programming chooses where to cut the stream into windows:
the cost is padding plus a penalty for each cut inside a document, small at the end of a sentence and
larger elsewhere. The best start of a window is kept in a monotone queue, so the work is linear in the
number of possible cuts. Each input partition is packed by itself, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from linkrank.llm.batches import slices

PIECES = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
LOWER = bytes(c + 32 if 65 <= c < 91 else c for c in range(256))
#: Bounds the memory for encoded words; beyond it the table starts anew.
KEPT_WORDS = 1_500_000


class Costs(NamedTuple):
    """In padding tokens: a new sequence, a cut after a sentence, a cut elsewhere, and the longest stretch without a place to cut."""

    sequence: int = 32
    sentence: int = 4
    anywhere: int = 40
    stretch: int = 64


class Encoder(dict):
    """Token ids (as little-endian 32-bit bytes) of the words met so far, as the tokenizer gives them.

    The tokenizer must split at white space and ignore ASCII case, so that a text's ids are those of its
    words, one after another.
    """

    def __init__(self, model: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.model = Tokenizer.from_str(model)
        self.enders = np.array([self.model.token_to_id(f"{x}</w>") for x in ".!?"])

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > 1 and word[-1] in b".,!?;:" and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = np.array(self.model.encode(word.decode(), add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: str, end_id: int) -> np.ndarray:
        if len(self) > KEPT_WORDS:
            self.clear()
        data = text.encode()
        words = (data if b"<|" in data else data.translate(LOWER)).split()
        return np.frombuffer(b"".join([*map(self.__getitem__, words), end_id.to_bytes(4, "little")]), "<u4")


ENCODERS: dict[str, Encoder] = {}


def cut_places(ends: np.ndarray, sentences: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Positions where the stream may be cut, from 0 to its end, and the penalty of each."""
    known = np.union1d(np.append(0, ends), sentences)
    gaps = np.diff(known)
    more = (gaps - 1) // costs.stretch
    first = np.repeat(np.cumsum(more) - more, more)
    between = np.repeat(known[:-1], more) + costs.stretch * (np.arange(more.sum()) - first + 1)
    places = np.union1d(known, between)
    penalty = np.full(len(places), costs.anywhere)
    penalty[np.searchsorted(places, sentences)] = costs.sentence
    penalty[np.searchsorted(places, np.append(0, ends))] = 0
    return places, penalty


def windows(places: np.ndarray, penalty: np.ndarray, size: int, costs: Costs) -> list[int]:
    """The cheapest cuts, first and last place included, with no window longer than size.

    A window of n tokens is padded to size unless n is a power of two.
    """
    exact: dict[int, list[int]] = {}
    for power in (1 << k for k in range(4, size.bit_length()) if 1 << k <= size):
        at = np.searchsorted(places, places - power)
        for j in np.flatnonzero((places >= power) & (places[at] == places - power)).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    p, extra = places.tolist(), penalty.tolist()
    best, back = [0] * len(p), [0] * len(p)
    queue: deque[int] = deque([0])
    for j in range(1, len(p)):
        while p[queue[0]] < p[j] - size:
            queue.popleft()
        i = queue[0]
        least = best[i] + p[i] + size - p[j]
        for k in exact.get(j, ()):
            if best[k] < least:
                i, least = k, best[k]
        best[j], back[j] = least + extra[j] + costs.sequence, i
        value = best[j] + p[j]
        while queue and best[queue[-1]] + p[queue[-1]] >= value:
            queue.pop()
        queue.append(j)
    cuts = [len(p) - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return [p[i] for i in reversed(cuts)]


def powers_of_two(start: int, end: int, size: int, costs: Costs) -> list[int]:
    """Cuts of a last window: parts of a power of two each, if that costs less than padding it."""
    parts = [1 << k for k in range((end - start).bit_length(), -1, -1) if (end - start) >> k & 1]
    if len(parts) == 1 or (len(parts) - 1) * (costs.sequence + costs.anywhere) >= size - (end - start):
        return [end]
    return (start + np.cumsum(parts)).tolist()


class Packer:
    """Turns a stream of documents into pieces; holds the documents since the last settled cut."""

    def __init__(self, size: int, enders: np.ndarray, costs: Costs, first_sequence: int):
        self.size, self.enders, self.costs, self.sequence = size, enders, costs, first_sequence
        self.held: list[tuple[object, int, np.ndarray, int]] = []  # key, tokens before, rest, all tokens
        self.tokens = 0

    def add(self, key: object, ids: np.ndarray) -> None:
        self.held.append((key, 0, ids, len(ids)))
        self.tokens += len(ids)

    def settled(self, last: bool) -> Iterator[tuple]:
        """Pieces of all windows but the last one, or of all if no more documents come."""
        if not self.held:
            return
        stream = np.concatenate([x[2] for x in self.held])
        ends = np.cumsum([len(x[2]) for x in self.held])
        sentences = np.flatnonzero(np.isin(stream, self.enders)) + 1
        cuts = windows(*cut_places(ends, sentences[sentences < len(stream)], self.costs), self.size, self.costs)
        cuts = cuts[:-1] + powers_of_two(cuts[-2], cuts[-1], self.size, self.costs) if last else cuts[:-1]
        starts, k = ends - [len(x[2]) for x in self.held], 0
        for a, b in zip(cuts, cuts[1:], strict=False):
            at = a
            while at < b:
                key, before, _, total = self.held[k]
                to = min(b, int(ends[k]))
                yield key, before + at - int(starts[k]), to - at, zlib.crc32(stream[at:to].tobytes()), total, self.sequence, at - a, b - a
                at, k = to, k + (to == ends[k])
            self.sequence += 1
        rest = self.held[k:]
        if rest:
            key, before, ids, total = rest[0]
            used = cuts[-1] - int(starts[k])
            rest[0] = (key, before + used, ids[used:].copy(), total)
        self.held, self.tokens = rest, len(stream) - cuts[-1]


def pack(docs: DataFrame, tokenizer: str | Path, key: str = "doc_id", text: str = "text", size: int = 2048, end_id: int = 1, costs: Costs = Costs(), settle_tokens: int = 1 << 19) -> DataFrame:
    """Pack whole documents into sequences of at most size tokens; one row per piece of a document.

    tokenizer: path of a tokenizers JSON file that splits at white space and ignores case. Each
    document's ids end with end_id, so a null or empty text is a document of one token. Documents keep the
    order of their partition, repeated rows are packed as often as they come, and sequence_id is unique
    but not dense. Windows are chosen whenever settle_tokens tokens have come, which bounds memory to
    that and the longest text.
    """
    model = Path(tokenizer).read_text()
    schema = StructType([docs.schema[key], *StructType.fromDDL(PIECES).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        if model not in ENCODERS:
            ENCODERS.clear()
            ENCODERS[model] = Encoder(model)
        encoder, types = ENCODERS[model], to_arrow_schema(schema)
        packer = Packer(size, encoder.enders, costs, TaskContext.get().partitionId() << 33)
        as_batch = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), types, strict=True)], schema=types)
        for part in slices(batches, "text of the row"):
            for k, t in zip(part[key].to_pylist(), part["text of the row"].to_pylist(), strict=True):
                packer.add(k, encoder.encode(t or "", end_id))
            if packer.tokens >= settle_tokens and (rows := list(packer.settled(last=False))):
                yield as_batch(rows)
        if rows := list(packer.settled(last=True)):
            yield as_batch(rows)

    return docs.select(key, docs[text].cast("string").alias("text of the row")).mapInArrow(run, schema)
