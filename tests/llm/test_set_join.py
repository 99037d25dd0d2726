"""The n-gram join against comparing all pairs, and the promise of its signatures, on texts that the tests make up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from linkrank.llm.batches import scrambled
from linkrank.llm.set_join import Settings, join_similar, signatures


def similar_texts(seed: int) -> list[str | None]:
    """Texts of many lengths, each with copies in which some words differ, around the threshold."""
    draw, out = random.Random(seed), [None, "", " \n", "one", "One", "two words", "two words"]
    for size in (3, 4, 5, 8, 11, 20, 40, 80, 150, 400):
        base = [f"w{draw.randint(0, 300)}" for _ in range(size)]
        for _ in range(12):
            words = list(base)
            for _ in range(draw.randint(0, 1 + size // 40)):
                words[draw.randrange(size)] = f"x{draw.randint(0, 3)}"
            out.append(" ".join(words[: size - draw.randint(0, 1 + size // 20)]))
    return out


def expected(texts: list[str | None]) -> list[tuple[int, int]]:
    """(size of the set, smallest index reachable) by comparing all pairs."""
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and group[i] != group[j]:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize("leaf", [256, 4])
def test_groups_match_comparing_all_pairs(spark, leaf):
    texts = similar_texts(leaf)
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, set_id int, name string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, settings=Settings(leaf=leaf)).collect()}
    assert [got[i] for i in range(len(texts))] == expected(texts)


def test_similar_sets_share_a_signature():
    draw = np.random.default_rng(1)
    for size in [*range(7, 60), 100, 333, 2000]:
        for _ in range(20):
            elements = np.unique(scrambled(draw.integers(0, 1 << 60, 2 * size).astype(np.uint64)))
            common = elements[:size]
            more = int(draw.integers(0, size * 15 // 85 + 1))
            a = int(draw.integers(0, more + 1))
            one, two = np.append(common, elements[size : size + a]), np.append(common, elements[size + a : size + more])
            assert 100 * size >= 85 * (size + more)
            if more:
                assert np.intersect1d(*signatures([one, two], 85)).size, (size, a, more)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    base = " ".join(f"w{i}" for i in range(60))
    rows = [(None, base), (None, "alone " * 3), (5, base + " x"), (5, base + " x"), (4, base), (5, "other text of its own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(join_similar(docs).collect(), key=str)
    assert sorted([(None, 57, 4), (None, 1, None), (5, 58, 4), (5, 58, 4), (4, 57, 4), (5, 2, 5)], key=str) == sorted([tuple(r) for r in got], key=str)
    assert join_similar(docs.limit(0)).count() == 0
