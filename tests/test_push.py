"""Ranks kept current by pushing, against the exact solution, over batches, restarts and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkrank.plans import jobs, power
from linkrank.sources import text
from linkrank.streaming.ranks import current_ranks, stream_page_ranks


def exact_ranks(links: list[tuple[int, int]], alpha: float = 0.15) -> dict[int, float]:
    """The fixed point of the rank equation, by a dense solve."""
    ids = sorted({n for link in links for n in link})
    at = {n: i for i, n in enumerate(ids)}
    share = np.zeros((len(ids), len(ids)))
    for u, v in links:
        share[at[v], at[u]] += 1
    share /= np.maximum(share.sum(axis=0), 1)
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - (1 - alpha) * share, np.full(len(ids), alpha / len(ids))).tolist(), strict=True))


def test_ranks_stay_within_a_percent_after_every_batch_and_restart(spark, tmp_path):
    draw = random.Random(5)
    # A hub, repeated links, self-links and pages without out-links; the last batches bring new and old pages.
    links = [(draw.randint(0, 60 + 20 * b), 7 if draw.random() < 0.2 else draw.randint(0, 90 + 20 * b)) for b in range(3) for _ in range(200)]
    source, root, ck = (str(tmp_path / n) for n in ("in", "out", "ck"))
    for b in range(3):
        rows = [*links[200 * b : 200 * b + 200], (b, None), (None, b)]
        spark.createDataFrame(rows, "src long, dst long").coalesce(1).write.mode("append").parquet(source)
        # Each call is a restart from the stored progress.
        stream_page_ranks(spark.readStream.schema("src long, dst long").parquet(source), root, ck).awaitTermination()
        got = {r.id: r.rank for r in current_ranks(spark, root).collect()}
        want = exact_ranks(links[: 200 * b + 200])
        assert got.keys() == want.keys()
        assert max(abs(got[i] - want[i]) / want[i] for i in want) <= 0.01


def test_personal_ranks_without_restart_pages_are_zero(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "src long, dst long")
    none = spark.createDataFrame([(99,)], "id long")
    assert {r.rank for r in power.personalized_pagerank(links, none).ranks.collect()} == {0.0}
    one = {r.id: r.rank for r in power.personalized_pagerank(links, spark.createDataFrame([(1,), (1,), (99,)], "id long"), eps=1e-12).ranks.collect()}
    first = 0.15 / (1 - 0.85**3)
    assert one == pytest.approx({1: first, 2: 0.85 * first, 3: 0.85**2 * first, 4: 0.0})


def test_graphs_with_text_ids(spark, tmp_path):
    lines = [("a-links.txt", i, line) for i, line in enumerate(["# made up", "Ann\tBob ", "0012\t12", "12\t0012\r", "Bob\tAnn\tmore", "Bob\t", "no tab", "", "é,\"x\"\tAnn"])]
    parsed = text.parse_edge_list(spark.createDataFrame([*lines, ("b-links.txt", 0, "x\ty")], "file string, pos long, line string"), id_type="string")
    out = str(tmp_path / "ranked")
    result = jobs.rank_text_id_files(parsed, out)
    assert sorted((r.file, r.pos) for r in result.quarantine.collect()) == [("a-links.txt", 5), ("a-links.txt", 6)]
    ranks = {(r.file, r.id): (r.position, r.rank) for r in result.rows.collect()}
    assert [i for _, i in sorted((p, i) for (f, i), (p, _) in ranks.items() if f == "a-links.txt")] == ["Ann", "Bob", "0012", "12", 'é,"x"']
    assert ranks["b-links.txt", "y"][1] == pytest.approx(0.075 * 1.85)
    files = [p for p in (tmp_path / "ranked").glob("file=*/*.csv")]
    assert len(files) == 2
    assert spark.read.csv(f"{out}/file=a-links.txt", schema="id string, rank double").count() == 5
    with pytest.raises(FileExistsError):
        jobs.rank_text_id_files(parsed, out)
