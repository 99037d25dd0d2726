"""Pseudonyms for personal data: each entity gets a surrogate of its own kind and format.

A surrogate is drawn from a keyed hash of the entity, so the same person or number gets the same one in
every document, without a table of originals to guard. Before use, surrogates are checked across the
corpus: one that two entities share, or that is itself an entity of the corpus, is drawn again.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.batches import annotated, unwrapped, wrapped, written

EMAIL = re.compile(r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+")
NUMBER = re.compile(r"(?<![\w.+-])(?:(?P<ip>\d{1,3}(?:\.\d{1,3}){3})|(?P<card>\d{4}(?:[ -]?\d{4}){3})|(?P<phone>(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\+\d{8,14}|(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\d|0\d)(?:[ .-]\d{2}){4}|(?:\+\d{1,3}[ .-]?(?:\(0\) ?)?\(?[1-9]\d{1,4}|\(?0[1-9]\d{1,4})(?:\) ?|[ ./-]| / )\d{2,8}(?:[ -]\d{2,5}){0,3}|0[1-9]\d{8,10}))(?![\w-]|\.\d)")
#: Forms of address, by the gender that they tell.
TITLES = {"Mr": "m", "Mr.": "m", "Mrs": "f", "Mrs.": "f", "Ms": "f", "Ms.": "f", "Herr": "m", "Frau": "f", "Monsieur": "m", "Madame": "f", "Señor": "m", "Señora": "f", "Господин": "m", "Госпожа": "f"}
#: A name may go on after an apostrophe, as O'Brien does; the s of a genitive is no part of it.
PART = r"[^\W\d_]+(?:['’][A-ZÀ-Þ][^\W\d_]*)*"
NAME = re.compile(r"\b(" + "|".join(re.escape(t) for t in sorted(TITLES, key=len, reverse=True)) + rf") ({PART})(?: ({PART}))?")
WORD = re.compile(PART)
#: Given names by script and gender.
GIVEN = {
    "latin": {"m": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noel Oscar Paul Robert Simon Thomas Victor".split(), "f": "Anna Bella Clara Diana Emma Flora Greta Helena Ida Julia Laura Maria Nina Olga Paula Rosa Sara Teresa Vera Zoe".split()},
    "cyrillic": {"m": "Антон Борис Виктор Глеб Денис Иван Кирилл Максим Олег Павел".split(), "f": "Анна Вера Галина Дарья Елена Ирина Мария Нина Ольга Софья".split()},
}
#: Beginnings and ends of family names by script.
FAMILY = {"latin": ("Al Ber Cor Dan El Fal Gar Hol Jen Kar Lan Mar Nor Os Pel Ros Sal Tor Val Wer".split(), "ben der ford ger hart kin land man ner ov rell son ter ton vik well win wood".split()), "cyrillic": ("Бел Вол Гор Дуб Зим Кот Лес Мор Нов Сок".split(), "аров енко инский ов овский".split())}
ENTITIES = "entities array<struct<kind string, start int, end int, value string>>"


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(d) if i % 2 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def entities(text: str) -> list[tuple[str, int, int, str]]:
    """Kind, start, end and comparable form of each entity, in order and without overlap."""
    found = []
    if "@" in text:
        found += [("email", *m.span(), m[0].lower()) for m in EMAIL.finditer(text)]
    found += [(m.lastgroup, *m.span(), m[0] if m.lastgroup == "ip" else re.sub(r"\D", "", m[0])) for m in NUMBER.finditer(text) if (max(map(int, m[0].split("."))) < 256 if m.lastgroup == "ip" else sum(map(str.isdigit, m[0])) > 6)]
    known: dict[str, str] = {}
    if not TITLES.keys().isdisjoint(text.split()):
        for m in NAME.finditer(text):
            names = [(a, b, text[a:b]) for a, b in (m.span(2), m.span(3)) if a >= 0 and text[a].isupper()]
            if names and names[0][0] == m.start(2):
                found += [("family" if i == len(names) - 1 else f"given {TITLES[m[1]]}", a, b, name.capitalize()) for i, (a, b, name) in enumerate(names)]
                known |= {name.capitalize(): kind for kind, _, _, name in found[-len(names) :] if name not in known}
        # The same names without a form of address, wherever they stand.
        found += [(known[m[0].capitalize()], *m.span(), m[0].capitalize()) for m in WORD.finditer(text) if m[0][0].isupper() and m[0].capitalize() in known] if known else []
    out, at = [], 0
    for x in sorted(found, key=lambda x: (x[1], -x[2])):
        if x[1] >= at:
            out.append(x)
            at = x[2]
    return out


def surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """The comparable form of the entity that stands in for another: same kind, length, script and gender.

    Short forms are few, and may all be taken. Later attempts are therefore longer, so that one is free in the end.
    """
    stream = iter(hashlib.shake_256(hmac.digest(key, f"{kind}\n{value}\n{attempt}".encode(), "sha256")).digest(8 * (len(value) + attempt) + 64))
    draw = lambda n: (next(stream) << 16 | next(stream) << 8 | next(stream)) % n
    if kind == "email":
        name, _, host = value.rpartition("@")
        mixed = lambda s: "".join(str(draw(10)) if c.isdigit() else chr(97 + draw(26)) if c.isalpha() else c for c in s)
        first, dot, rest = host.partition(".")
        return f"{mixed(name + 'x' * (attempt // 2))}@{mixed(first)}{dot}{'example.' if not rest.startswith('example') else ''}{rest}"
    if kind == "ip":
        part = {1: lambda: draw(9) + 1, 2: lambda: draw(90) + 10, 3: lambda: draw(156) + 100}
        if attempt >= 8:
            return "2001:db8:" + ":".join(f"{draw(1 << 16):x}" for _ in range(6))
        return ".".join(str(part[min(3, len(x) + attempt // 2)]()) for x in value.split("."))
    if kind == "card":
        digits = value[0] + "".join(str(draw(10)) for _ in value[2:])
        right = luhn_digit(digits)
        return digits + (right if luhn_digit(value[:-1]) == value[-1] else str((int(right) + 1 + draw(9)) % 10))
    if kind == "phone":
        return value[0] + "".join(str(draw(10)) for _ in value[1:] + "0" * (attempt // 4))
    script = "cyrillic" if "Ѐ" <= value[0] <= "ӿ" else "latin"
    parts = [GIVEN[script][kind[-1]]] if kind.startswith("given") else [*FAMILY[script]]
    # Later attempts get longer names, since short ones are few.
    name = "".join(x[draw(len(x))] for x in parts) + "".join(FAMILY[script][1][draw(len(FAMILY[script][1]))] for _ in range(attempt))
    # Russian family names tell the gender.
    return re.sub("ский$", "ская", re.sub("в$", "ва", name)) if kind == "family" and script == "cyrillic" and value[-1] in "ая" else name


def in_form(original: str, kind: str, new: str) -> str:
    """The surrogate written as the original was: its separators, and its letter case."""
    if kind in ("card", "phone"):
        digits = iter(new)
        return "".join(next(digits) if c.isdigit() else c for c in original) + "".join(digits)
    return new.upper() if original.isupper() and len(original) > 1 else new


def collision_free(found: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, surrogate) for every distinct entity of found; no surrogate stands for two, or is an entity itself."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            new = [surrogate(key, *x) for x in zip(*(b[c].to_pylist() for c in ("kind", "value", "attempt")), strict=True)]
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(new, pa.string())], names=[*b.schema.names, "surrogate"])

    all_values = written(found.select(F.explode("entities").alias("e")).select("e.kind", "e.value").distinct())
    settled, rest, attempt = None, all_values, 0
    while True:
        new = rest.withColumn("attempt", F.lit(attempt)).mapInArrow(draw, "kind string, value string, attempt int, surrogate string")
        taken = all_values.select("kind", F.col("value").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("kind", "surrogate"))
        first = F.min("value").alias("first")
        new = written(new)
        good = new.join(new.groupBy("kind", "surrogate").agg(first), ["kind", "surrogate"]).where("value = first").join(taken, ["kind", "surrogate"], "left_anti").select("kind", "value", "surrogate")
        settled = written(good if settled is None else settled.unionByName(good))
        rest = written(rest.join(settled, ["kind", "value"], "left_anti"))
        if rest.isEmpty():
            return settled
        attempt += 1


def pseudonymise(docs: DataFrame, key: bytes, text: str = "text") -> DataFrame:
    """The same rows with personal data in the text replaced, and n_entities added (in place of a column of that name).

    Covers email addresses, telephone and card numbers, IP addresses, and names after a form of address
    with their other mentions in the same text.
    Equal entities get equal surrogates and different ones different surrogates, across all rows. Texts
    without entities, null and empty ones stay as they are.
    """

    def find(texts: pa.Array) -> list:
        return [[[dict(zip(("kind", "start", "end", "value"), x, strict=True)) for x in entities(t or "")] for t in texts.to_pylist()]]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = []
            for old, spans, new in zip(b["text"].to_pylist(), b["entities"].to_pylist(), b["surrogates"].to_pylist(), strict=True):
                to, parts, at = dict(new), [], 0
                for s in spans:
                    parts += [old[at : s["start"]], in_form(old[s["start"] : s["end"]], s["kind"], to[f"{s['kind']}\n{s['value']}"])]
                    at = s["end"]
                out.append("".join(parts) + old[at:])
            yield pa.RecordBatch.from_arrays([b["doc"], pa.array(out, pa.string()), b["n_entities"]], names=["doc", "text", "n_entities"])

    found = annotated(wrapped(docs, text), "text", ENTITIES, find).withColumn("n_entities", F.size("entities").cast("long"))
    lists = written(found.where("n_entities > 0").select("entities").distinct())
    each = lists.select(F.to_json("entities").alias("of"), F.explode("entities").alias("e")).select("of", "e.kind", "e.value").distinct()
    pair = F.struct(F.concat_ws("\n", "kind", "value"), "surrogate")
    new = each.join(collision_free(lists, key), ["kind", "value"]).groupBy("of").agg(F.map_from_entries(F.collect_list(pair)).alias("surrogates"))
    held = found.where("n_entities > 0").withColumn("of", F.to_json("entities")).join(new, "of")
    result = found.select("doc", "text", "n_entities")
    result = result.where("n_entities = 0").unionByName(held.select("doc", "text", "n_entities", "entities", "surrogates").mapInArrow(replace, result.schema))
    return unwrapped(result.withColumn("doc", F.col("doc").withField("n_entities", F.col("n_entities"))), docs.withColumn("n_entities", F.lit(0)), text)
