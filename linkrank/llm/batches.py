"""Text columns inside tasks: bounded slices of Arrow batches, and hashed words found without a loop.

A word is a run of bytes other than space and the controls tab to carriage return, with A-Z folded to
a-z. Its 64-bit hash depends on its bytes alone, so every task and every run agrees on it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkrank.session import checkpoint_dir

SLICE_BYTES = 2 << 20
#: Odd multipliers: of the byte polynomial, and of the finishing mix.
BASE, MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
MASK = (1 << 64) - 1


def scrambled(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(MIX)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(MIX)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64))
BYTE_VALUES[65:91] = BYTE_VALUES[97:123]
#: The same with A-Z apart from a-z.
CASED_VALUES = scrambled(np.arange(1, 257, dtype=np.uint64))
BLANK = np.zeros(256, dtype=bool)
BLANK[[32, *range(9, 14)]] = True
#: All ASCII but letters and digits: for words without their punctuation.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: Bits of the map that thins out rows before a join; its size does not depend on the input.
MAP_BITS = 1 << 24
POWERS = {BASE: np.ones(1, np.uint64), pow(BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base modulo 2**64, kept and extended as longer texts come."""
    if len(POWERS[base]) < n:
        out = np.full(max(n, SLICE_BYTES + (1 << 16)), base, np.uint64)
        out[0] = 1
        POWERS[base] = np.multiply.accumulate(out)
    return POWERS[base][:n]


class Bytes(NamedTuple):
    """The texts of a slice as one byte array; text i is data[bounds[i]:bounds[i + 1]]."""

    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """One entry a word: its hash, the index of its text, and its first and past-the-end byte."""

    hash: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def as_bytes(texts: pa.Array) -> Bytes:
    """The UTF-8 bytes of a string column without a copy; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    if data is None or bounds[-1] == bounds[0]:
        return Bytes(np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64))
    return Bytes(np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0])


def prefix_sums(data: np.ndarray, values: np.ndarray = BYTE_VALUES) -> np.ndarray:
    """Sums from which spans_hash takes the hash of any byte range."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(BASE, len(data)), out=out[1:])
    return out


def spans_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges; equal bytes give equal hashes wherever they stand."""
    return scrambled((sums[end] - sums[start]) * powers(pow(BASE, -1, 1 << 64), len(sums))[start] + (end - start).astype(np.uint64))


def words_of(texts: Bytes, values: np.ndarray = BYTE_VALUES, blanks: np.ndarray = BLANK) -> Words:
    """All words in order; no word spans two texts. values tell bytes apart, blanks part words."""
    data, bounds = texts
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, none)
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    blank = blanks[data]
    first, last = ~blank, ~blank
    first[1:] &= blank[:-1] | cut[1:-1]
    last[:-1] &= blank[1:] | cut[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(spans_hash(prefix_sums(data, values), start, end), np.searchsorted(bounds, start, "right") - 1, start, end)


def shingled(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of n words within a text, and the index of each run's first word."""
    k = len(words.hash) - n + 1
    if k <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hash[:k].copy()
    for i in range(1, n):
        out = out * np.uint64(BASE) + words.hash[i : i + k]
    at = np.flatnonzero(words.text[:k] == words.text[n - 1 :])
    return scrambled(out[at]), at


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about limit bytes at most, or are one text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        total, start = 0, 0
        for i, size in enumerate(sizes.tolist()):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                total, start = 0, i
            total += size
        if len(sizes) > start:
            yield batch.slice(start)


def annotated(docs: DataFrame, text: str, added: str, compute: Callable[[pa.Array], list], keep: list[str] | None = None) -> DataFrame:
    """Add columns computed from a text column, slice by slice, in the tasks that read it.

    added: their names and types as DDL; a kept column of the same name gives way. compute: takes the
    texts of a slice, returns a value list or array for each added column. keep: the columns kept, all
    by default.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (docs.columns if keep is None else keep) if c not in new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(new)
        for part in slices(batches, "text of the row"):
            columns = [part[c] for c in kept] + [pa.array(v, type=f.type) for v, f in zip(compute(part["text of the row"]), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, *new.names])

    return with_text(docs, text, kept).mapInArrow(run, StructType([*(docs.schema[c] for c in kept), *new.fields]))


def chosen(docs: DataFrame, text: str, choose: Callable[[pa.Array], list[bool]]) -> DataFrame:
    """The rows whose text choose accepts, with their columns as they are."""
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text of the row"):
            yield part.select(columns).filter(pa.array(choose(part["text of the row"]), pa.bool_()))

    return with_text(docs, text, columns).mapInArrow(run, docs.schema)


def with_text(docs: DataFrame, text: str, kept: list[str]) -> DataFrame:
    return docs.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{text}`").cast("string").alias("text of the row"))


def wrapped(docs: DataFrame, text: str) -> DataFrame:
    """(doc, text): all other columns in one struct, so that no name of theirs can clash."""
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("doc"), F.col(f"`{text}`").alias("text"))


def unwrapped(rows: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """The columns of docs again, from (doc, text)."""
    return rows.select(*(F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns))


def fold(key: str | Column, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo folds; a null key counts as empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def written(rows: DataFrame) -> DataFrame:
    """Rows computed once and kept as a table in the session's shared checkpoint folder.

    Read back as files, they have their true size. A checkpoint would keep the estimate of the plan behind it, and
    a loop of joins multiplies such estimates until Spark is busy with nothing but their digits.
    """
    path = f"{checkpoint_dir(rows.sparkSession)}/tables/{uuid.uuid4()}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def bit_map(rows: DataFrame, key: str, size: int = MAP_BITS) -> np.ndarray:
    """A map of the keys (long) of rows for maybe_in; it takes size / 8 bytes, whatever the number of rows."""
    place = F.pmod(F.col(key), F.lit(size)) + 1
    bits = np.zeros(size // 8, np.uint8)
    for bucket, part in rows.groupBy(F.bitmap_bucket_number(place)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place))).toLocalIterator():
        bits[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(part, np.uint8)
    return bits


def maybe_in(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in a bit map: true for all that are, and for few others while the map is mostly empty."""
    at = keys & (8 * len(bits) - 1)
    return (bits[at >> 3] >> (at & 7) & 1).astype(bool)


def thinned(docs: DataFrame, rows: DataFrame, key: str = "row", once: bool = False) -> DataFrame:
    """Rows of docs that may share their key (long) with one of rows: all that do, and few others, chosen without a shuffle.

    once: leave out rows whose key the same task has seen before.
    """
    bits = bit_map(rows, key)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for b in batches:
            keys = b[key].to_numpy()
            use = maybe_in(bits, keys)
            if once:
                for i in np.flatnonzero(use).tolist():
                    use[i] = keys[i] not in seen
                    seen.add(keys[i])
            yield b.filter(pa.array(use))

    return docs.mapInArrow(keep, docs.schema)
