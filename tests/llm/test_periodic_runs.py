"""Runs of repeated words against a search of all periods, on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest

from linkrank.llm.periodic_runs import Settings, find_runs, runs_of, summarised


def brute_force(words: list[str], settings: Settings) -> list[tuple[int, int, int]]:
    """(start, length, period) of every stretch that keeps its smallest period, by trying each period."""
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words)):
        i = 0
        while i + q < len(words):
            n = 0
            while i + q + n < len(words) and words[i + n] == words[i + q + n]:
                n += 1
            if n and q + n >= max(settings.length, settings.times * q):
                found.setdefault((i, q + n), q)
            i += n + 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def drawn(seed: int) -> str:
    """A text that repeats itself often: few different words, and copies of its own passages."""
    draw = random.Random(seed)
    words = [draw.choice("abc"[: draw.randint(1, 3)]) for _ in range(draw.randint(0, 40))]
    for _ in range(draw.randint(0, 4)):
        a = draw.randint(0, len(words))
        words[a:a] = words[a : a + draw.randint(1, 8)] * draw.randint(1, 7)
    return " ".join(words)


@pytest.mark.parametrize("settings", [Settings(), Settings(length=4, times=2), Settings(length=9, times=3)])
def test_runs_match_a_search_of_all_periods(settings):
    texts = [None, "", " \n ", "x", "x " * 500, "a b " * 300 + "c", *map(drawn, range(600))]
    got = runs_of(pa.array(texts, pa.string()), settings)
    for text, runs in zip(texts, got, strict=True):
        assert [(r["start"], r["length"], r["period"]) for r in runs] == brute_force((text or "").split(), settings), text


def test_long_periods_and_very_long_texts():
    unit = [f"w{i}" for i in range(3000)]
    text = " ".join(["before", *unit * 4, "w0", "after"])
    assert runs_of(pa.array([text, "one " * 400_000]), Settings()) == [[{"start": 1, "length": 12001, "period": 3000}], [{"start": 0, "length": 400_000, "period": 1}]]


def test_flat_rows_with_odd_input(spark):
    rows = [(1, "a b a b a b a b c", "x"), (1, "a b a b a b a b c", "x"), (None, "z z z z z z", "x"), (2, None, "x"), (3, "", "x"), (4, "A a A a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(summarised(find_runs(docs)).collect(), key=lambda r: (r.doc_id is None, r.doc_id or 0))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    one = (1, 1, 0, 8, 2, 4000, digest("0,8,2\n"), digest("a b c"))
    assert [tuple(r) for r in got] == [one, one, (2, 0, None, None, None, None, digest(""), digest("")), (3, 0, None, None, None, None, digest(""), digest("")), (4, 0, None, None, None, None, digest(""), digest("A a A a")), (None, 1, 0, 6, 1, 6000, digest("0,6,1\n"), digest("z"))]
    assert find_runs(docs.limit(0)).count() == 0
