"""Counts of the filter audit against running the filters in every order, on small rows that the tests make up."""

from __future__ import annotations

import collections
import random
import re
from itertools import permutations

from linkrank.llm.filter_audit import audit


def drawn_rows() -> list[tuple]:
    """(doc_id, text, source, mask): texts with few or many words, repeats, capitals, symbols and copies."""
    draw, rows = random.Random(3), []
    for i in range(300):
        words = [f"w{draw.randint(0, draw.choice([20, 5000]))}" for _ in range(draw.choice([0, 5, 49, 50, 51, 80]))]
        text = " ".join(words) + draw.choice(["", "", "", "*", " ÄB", " CAPITALS" * 9])
        rows.append((i if i % 11 else None, draw.choice([text, text, None, "copied", "copied " * 60]), draw.choice(["a", "b", "", None]), "x"))
    return [*rows, *rows[20:30], (7, "same key", "a", "x"), (7, "same key", "b", "x"), (9, "same key", "b", "x")]


def fails(rows: list[tuple]) -> list[str]:
    lowest: dict[str, int] = {}
    for key, text, *_ in rows:
        if key is not None:
            lowest[text or ""] = min(key, lowest.get(text or "", key))
    out = []
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in lowest and lowest[text] != key}
        out.append("".join(f for f, x in tests.items() if x))
    return out


def test_counts_match_running_every_order(spark):
    rows = drawn_rows()
    labels = [(i, i % 2, i % 3 % 2, "x") for i in range(0, 200, 2)] + [(4, 1, 1, "x"), (None, 1, 1, "x")]
    good, toxic = ({k for k, *marks, _ in labels if marks[at] == 1 and k is not None} for at in (0, 1))
    want: collections.Counter = collections.Counter()
    for (key, _, part, _), failed in zip(rows, fails(rows), strict=True):
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                at = part or "", order, step
                want[at, "kept"] += not gone and f not in failed
                want[at, "redundant"] += gone and f in failed
                want[at, "unique_fails"] += failed == f
                if f in failed and not gone:
                    gone = True
                    want[at, "removed"] += 1
                    want[at, "good_lost"] += key in good
                    want[at, "toxic_lost"] += key in toxic
                    want[part or "", f] += 1
    got = audit(spark.createDataFrame(rows, "doc_id long, text string, source string, mask string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int, n string")).collect()
    assert len({(r.part, r.filter_order, r.step) for r in got}) == len(got) == 3 * 600
    for r in got:
        at = r.part, r.filter_order, r.step
        assert {c: r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")} == {c: want[at, c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")}, at
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]


def test_no_documents_give_no_rows(spark):
    assert audit(spark.createDataFrame([], "doc_id long, text string, source string"), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
