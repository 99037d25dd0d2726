"""Documents joined by the similarity of their n-gram sets, with signatures from enumerated partitions.

Two similar sets of about one size differ in few elements. The domain of all n-grams is divided into groups, so
many that two such sets differ by one element at most in some group, and each group into PARTS parts. Then all
parts of that group but one are equal in both sets. A set's signatures are therefore hashes of what it has in
each choice of all parts but one, for every group: similar sets always share a signature, and others rarely do.

The bound on the difference depends on the size, so sizes are divided into bands. A set is signed for its own
band, and for the next one if a larger partner may lie there.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import annotated, bit_map, maybe_in, scrambled, written
from linkrank.llm.shingles import first_linked, linked_groups, minwise, shingle_sets, with_groups

PARTS = 3


class Settings(NamedTuple):
    """percent: of the union that two sets must share to be linked.

    leaf: sets with one signature that are compared together; larger groups are compared in parts, and what may
    be missing between these is found by the rarest n-grams. maybe: share of equal minwise tokens from which two
    sets are compared in full, over five standard deviations below the threshold. at_once: n-grams compared
    together in a task.
    """

    words: int = 4
    percent: int = 85
    leaf: int = 256
    maybe: float = 0.6
    at_once: int = 1 << 21


def band_ends(largest: int, percent: int) -> np.ndarray:
    """The largest size of each band, up to the band after the one that holds largest; similar sets lie in the same band or in neighbouring ones.

    A band is twice as wide as that needs, so that only half of all sets have partners in the next one.
    """
    ends = [0]
    while len(ends) < 3 or ends[-2] < largest:
        ends.append(100 * (100 * (ends[-1] + 1) // percent) // percent)
    return np.array(ends)


def signatures(sets: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """The signatures of each set of hashed n-grams; equal sets have the same, and an empty set has none."""
    sizes = np.array([len(s) for s in sets])
    ends = band_ends(int(sizes.max(initial=0)), percent)
    own, out = np.searchsorted(ends, sizes), []
    elements, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    for band, signs in ((own, sizes > 0), (own + 1, 100 * sizes // percent > ends[own])):
        # Similar sets of the band differ in so many elements at most. Without any they are equal, and need no signature.
        differ = 2 * ends[band] * (100 - percent) // (100 + percent)
        groups = np.where(signs & (differ > 0), differ // 2 + 1, 0)
        first = np.cumsum(groups) - groups
        use = groups[owner] > 0
        mine, who = scrambled(elements[use] ^ scrambled(band[owner[use]].astype(np.uint64) + np.uint64(1))), owner[use]
        parts = np.zeros(int(groups.sum()) * PARTS, np.uint64)
        np.add.at(parts, first[who] * PARTS + (mine % (groups[who] * PARTS).astype(np.uint64)).astype(np.int64), scrambled(mine + np.uint64(1)))
        parts = parts.reshape(-1, PARTS)
        holder = np.repeat(np.arange(len(sets)), groups)
        group = np.arange(len(holder)) - first[holder]
        name = scrambled((band[holder].astype(np.uint64) << np.uint64(40) | group.astype(np.uint64))[:, None] * np.uint64(PARTS) + np.arange(PARTS, dtype=np.uint64))
        # The sum over all parts but one.
        signed = scrambled(parts.sum(axis=1, keepdims=True) - parts ^ name).ravel()
        out.append(np.split(signed, (np.cumsum(groups) * PARTS)[:-1]) if len(sets) else [])
    return [np.concatenate(pair) for pair in zip(*out, strict=True)]


def signed(docs: DataFrame, key: str, text: str, settings: Settings) -> DataFrame:
    """For every row its key, a hash of its text, the size, hash and minwise tokens of its set, and the signatures, where the task has not given them before."""
    seen: set[int] = set()

    def compute(texts: pa.Array) -> list:
        sets = shingle_sets(texts, settings.words)
        ids = scrambled(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)
        new = [i for i, x in enumerate(ids.tolist()) if len(sets[i]) and x not in seen and not seen.add(x)]
        names: list = [None] * len(sets)
        for i, x in zip(new, signatures([sets[i] for i in new], settings.percent), strict=True):
            names[i] = x.view(np.int64)
        # Half of each token tells sets apart well enough.
        tokens = [np.frombuffer(minwise(s), np.uint16).astype(np.uint8).tobytes() if len(s) else None for s in sets]
        return [[len(s) for s in sets], ids, tokens, names]

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    return annotated(rows, "text", "n_shingles long, set_id long, tokens binary, signatures array<long>", compute, ["key", "text_hash"])


def shared_signatures(signed_sets: DataFrame) -> DataFrame:
    """(name, n, set_id): those of signed_sets (set_id, signatures) that have a signature in common, n of them; of groups with the same members one stays."""
    # Two short hashes are enough to tell a signature of several sets, and take half the room of their ids.
    known = F.hash("set_id")
    signs = signed_sets.select(F.explode("signatures").alias("signature"), known.alias("known"))
    shared = written(signs.groupBy("signature").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low < high").select("signature"))
    bits = bit_map(shared, "signature", 1 << 27)

    def maybe_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            signature = pc.list_flatten(b["signatures"])
            use = np.flatnonzero(maybe_in(bits, signature.to_numpy()))
            yield pa.RecordBatch.from_arrays([signature.take(pa.array(use)), b["set_id"].take(pc.list_parent_indices(b["signatures"]).take(pa.array(use)))], names=["signature", "set_id"])

    few = signed_sets.select("set_id", "signatures").mapInArrow(maybe_shared, "signature long, set_id long")
    members = written(few.join(shared, "signature").distinct())
    # Both halves of a hash are summed, since neither sum can grow too large.
    hashed = F.xxhash64("set_id")
    name = F.xxhash64(F.sum(hashed.bitwiseAND(0x7FFFFFFF)), F.sum(F.shiftrightunsigned(hashed, 33)))
    groups = members.groupBy("signature").agg(F.count("*").alias("n"), name.alias("name")).groupBy("name").agg(F.min("signature").alias("signature"), F.max("n").alias("n"))
    return members.join(written(groups), "signature").select("name", "n", "set_id")


def compare(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """For each group of sets, pairs (a, b) that join those which look alike."""
    for batch in batches:
        for members in batch["members"]:
            ids = members.values.field("set_id").to_numpy()
            tokens = np.frombuffer(b"".join(members.values.field("tokens").to_pylist()), np.uint8).reshape(len(ids), -1)
            first = first_linked((tokens[:, None] == tokens[None]).sum(axis=2) >= settings.maybe * tokens.shape[1])
            at = np.flatnonzero(first != np.arange(len(ids)))
            if len(at):
                yield pa.RecordBatch.from_arrays([pa.array(ids[first[at]]), pa.array(ids[at])], names=["a", "b"])


def join_similar(docs: DataFrame, key: str = "doc_id", text: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Group documents whose n-gram sets are similar, directly or through others: (key, n_shingles, component_id).

    component_id is the smallest key of the group. A text of fewer words than an n-gram is one n-gram; texts
    without words are alone, also from each other. Repeated rows stay repeated; rows with one key and different
    texts are judged each by its text. A null key is never the smallest: in a group without another,
    component_id is null.
    """
    rows = written(signed(docs, key, text, settings))
    sets = written(rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("key").alias("lowest"), F.min("text_hash").alias("text_hash"), F.first("n_shingles").alias("n_shingles"), F.first("tokens").alias("tokens")))
    members = written(shared_signatures(rows.where("signatures IS NOT NULL").select("set_id", "signatures")))
    part = F.pmod(F.xxhash64("set_id", "name"), F.ceil(F.col("n") / settings.leaf))
    dealt = members.join(sets.select("set_id", "tokens"), "set_id").groupBy("name", part.alias("part")).agg(F.collect_list(F.struct("set_id", "tokens")).alias("members"))
    near = dealt.select("members").mapInArrow(lambda batches: compare(batches, settings), "a long, b long")
    crowd = members.where(F.col("n") > settings.leaf).select("set_id").distinct()
    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).cast("string").alias("text"))
    groups = linked_groups(texts, sets, near, crowd, settings)
    judged = with_groups(rows.select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")), sets, groups)
    return judged.select(F.col("key").alias(key), "n_shingles", "component_id")
