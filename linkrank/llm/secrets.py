"""Secret scanning with corpus-wide ownership frequency.

Patterns find candidate credentials in each text. Whether one looks live depends on the whole corpus:
a value that many owners hold is an example that people copy, one that a single owner holds is likely
that owner's own. Values are compared by hash, so no credential leaves the row it was found in.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import annotated, unwrapped, wrapped, written

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
OPAQUE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
KINDS = ("assign", "access", "hex", "opaque")
MIN_ASSIGNED, MIN_LONG = 8, 24
#: Bits a character that random strings over letters and digits reach, and words do not.
MIN_ENTROPY = 3.6
FOUND = "found array<struct<kind string, start int, end int, value string>>, n_assign long, n_access long, n_hex long, base_sha256 string"


def entropy(value: str) -> float:
    """Bits a character, from the value's own character counts."""
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())


def looks_random(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value)) and entropy(value) >= MIN_ENTROPY


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end (exclusive, in code points) and value of all candidates, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    if max(map(len, text.split()), default=0) >= MIN_LONG:
        found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
        taken = [(a, b) for _, a, b, _ in found]
        found += [("opaque", *m.span(), m[0]) for m in OPAQUE.finditer(text) if looks_random(m[0]) and not any(a < m.end() and m.start() < b for a, b in taken)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def scan(texts: pa.Array) -> list:
    out: list = [[], [], [], [], []]
    for text in texts.to_pylist():
        found = candidates(text or "")
        counts = Counter(kind for kind, *_ in found)
        base = ",".join(f"{kind}:{a}:{b}" for kind, a, b, _ in found if kind != "opaque")
        spans = [{"kind": kind, "start": a, "end": b, "value": hashlib.sha256(value.encode()).hexdigest()[:32]} for kind, a, b, value in found]
        for column, value in zip(out, (spans, counts["assign"], counts["access"], counts["hex"], hashlib.sha256(base.encode()).hexdigest()), strict=True):
            column.append(value)
    return out


def judged(found: DataFrame, owner: str, repository: str, wide_owners: int) -> DataFrame:
    """For each distinct list of candidates: the same list, with live true where few owners hold the value."""
    each = found.where(F.size("found") > 0).select(F.col(owner).alias("owner"), F.col(repository).alias("repository"), "found", F.explode(F.array_distinct("found.value")).alias("value"))
    holders = each.groupBy("value").agg(F.count_distinct(F.coalesce(F.col("owner").cast("string"), F.lit(""))).alias("owners"), F.count_distinct(F.coalesce(F.col("repository").cast("string"), F.lit(""))).alias("repositories"))
    lists = each.select("found", "value").distinct().join(holders, "value")
    verdicts = lists.groupBy("found").agg(F.map_from_entries(F.collect_list(F.struct("value", F.struct("owners", "repositories")))).alias("held"))
    spans = F.transform("found", lambda x: F.struct(x.kind.alias("kind"), x.start.alias("start"), x.end.alias("end"), F.col("held")[x.value].owners.alias("owners"), F.col("held")[x.value].repositories.alias("repositories"), (F.col("held")[x.value].owners < wide_owners).alias("live")))
    return verdicts.select(F.to_json("found").alias("of"), spans.alias("spans"))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", wide_owners: int = 3) -> DataFrame:
    """Find secrets in whole texts: key, n_assign, n_access, n_hex, base_sha256, and all spans judged.

    Each span has the number of distinct owners and repositories (rows' keys) that hold its value, and is
    live if fewer than wide_owners owners do. A long random-looking string counts only if it is live.
    Null texts count as empty and have no spans; a null owner is an owner of its own; repeated rows
    stay repeated.
    """
    keep = list(dict.fromkeys((key, owner)))
    found = written(annotated(docs, text, FOUND, scan, keep))
    spans = judged(found, owner, key, wide_owners)
    kept = F.filter(F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)), lambda x: (x.kind != "opaque") | x.live)
    return found.withColumn("of", F.to_json("found")).join(spans, "of", "left").select(key, "n_assign", "n_access", "n_hex", "base_sha256", kept.alias("spans"))


def without_live_secrets(docs: DataFrame, text: str = "text", key: str = "doc_id", owner: str = "source", wide_owners: int = 3) -> DataFrame:
    """The same rows and columns, with every live-looking secret in the text replaced by `[kind]`.

    Examples that many owners hold stay, as do all other characters. Where spans overlap they are
    replaced as one.
    """
    found = annotated(wrapped(docs, text), "text", FOUND, scan).select("doc", "text", F.col("doc")[key].alias("repository"), F.col("doc")[owner].alias("owner"), "found")
    spans = judged(written(found.where(F.size("found") > 0).select("owner", "repository", "found")), "owner", "repository", wide_owners)
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    piece = lambda done, x: F.when(x.start < done.at, F.struct(done.text.alias("text"), F.greatest(done.at, x.end).alias("at"))).otherwise(
        F.struct(F.concat(done.text, F.substring(F.col("text"), done.at + 1, x.start - done.at), F.lit("["), x.kind, F.lit("]")).alias("text"), x.end.alias("at")))
    masked = F.aggregate(F.filter("spans", lambda x: x.live), start, piece, lambda done: F.concat(done.text, F.substring(F.col("text"), done.at + 1, F.length("text"))))
    dirty = found.where(F.size("found") > 0).withColumn("of", F.to_json("found")).join(spans, "of").withColumn("text", masked)
    return unwrapped(found.where(F.size("found") == 0).select("doc", "text").unionByName(dirty.select("doc", "text")), docs, text)
