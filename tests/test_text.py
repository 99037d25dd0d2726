"""Line parsers: strict numbers, quarantine, and numbering that does not depend on splits.

The lines below are made up for the tests, including deliberately broken ones.
"""

from __future__ import annotations

import pytest

from linkrank.sources import text

SCHEMA = "file string, pos long, line string"


def lines(spark, file, body):
    rows, pos = [], 0
    for ln in body.split("\n"):
        rows.append((file, pos, ln))
        pos += len(ln.encode()) + 1
    return spark.createDataFrame(rows, SCHEMA)


def test_edge_list_rules(spark):
    body = "# tiny\n0\t1\n0012\t2 \r\n\n1 2\na\tb\n5\t6\textra column\n99999999999999999999\t1\n-1\t2\n7\t8\r\r"
    parsed = text.parse_edge_list(lines(spark, "g-links.txt", body))
    assert sorted((r["src"], r["dst"]) for r in parsed.rows.collect()) == [(0, 1), (5, 6), (12, 2)]
    assert parsed.quarantine.count() == 5
    report = text.edge_list_report(lines(spark, "g-links.txt", body)).first()
    assert (report["blank"], report["comments"], report["valid"], report["malformed"]) == (1, 1, 3, 5)
    with pytest.raises(text.MalformedLineError):
        text.parse_edge_list(lines(spark, "g-links.txt", body), on_error="fail")


def test_positional_numbering_counts_blank_lines(spark):
    body = "7\n1 2 2\n2 3\n0\n\n\n0 6\n6  2 \r"
    adj = {r["src"]: list(r["dsts"]) for r in text.parse_adjacency(lines(spark, "t.graph-txt", body)).rows.collect()}
    assert adj == {0: [1, 2, 2], 1: [2, 3], 2: [0], 5: [0, 6], 6: [6, 2]}


def test_line_numbers_do_not_depend_on_buckets(spark):
    body = "\n".join(str(i) * (i % 7) for i in range(500))
    df = lines(spark, "x.graph-txt", body)
    small = {(r["pos"], r["line_no"]) for r in text.number_lines(df, bucket_bytes=16).collect()}
    whole = {(r["pos"], r["line_no"]) for r in text.number_lines(df, bucket_bytes=1 << 30).collect()}
    assert small == whole
    assert sorted(n for _, n in small) == list(range(500))


def test_numbered_lines(spark):
    body = "-1.7\n0.1 2 2\n1.2 3 \r\n3.\n5.0 x\n6"
    parsed = text.parse_numbered(lines(spark, "t.numbered", body))
    got = {r["src"]: list(r["dsts"]) for r in parsed.rows.collect()}
    assert got == {0: [1, 2, 2], 1: [2, 3], 3: []}
    assert parsed.quarantine.count() == 2
    assert text.numbered_headers(lines(spark, "t.numbered", body)).first()["n"] == 7


def test_rank_lines_both_forms(spark):
    walk = lines(spark, "random-0.15-000.csv", "1;9e-07\n2;0.0005\n3;1.2e-05\r\n3;1.2e-05\nbad;1\n")
    power = lines(spark, "power.csv/part-00000.csv", "2,0.25\n1,0.125\n1;0.5")
    parsed = text.parse_rank_lines(walk.unionByName(power))
    got = sorted((r["file"][:6], r["id"], r["rank"]) for r in parsed.rows.collect())
    assert got == [("power.", 1, 0.125), ("power.", 2, 0.25), ("random", 1, 9e-07), ("random", 2, 0.0005),
                   ("random", 3, 1.2e-05), ("random", 3, 1.2e-05)]
    assert parsed.quarantine.count() == 2


def test_read_text_lines_rebuilds_offsets(spark, tmp_path):
    path = tmp_path / "g-links.txt"
    body = "# c\n0\t1\n\n12\t3\n"
    path.write_text(body)
    got = sorted((r["pos"], r["line"]) for r in text.read_text_lines(spark, str(path)).collect())
    assert got == [(0, "# c"), (4, "0\t1"), (8, ""), (9, "12\t3")]


def test_quarantine_tables(spark, tmp_path):
    from linkrank.sources.tables import validate_web_links

    links = spark.createDataFrame([(1, 2), (1, None), (1, 2), (3, 3)], "src long, dst long")
    checked = validate_web_links(links)
    assert checked.counts() == {"kept": 3, "quarantined": 1}
    checked.write_quarantine(str(tmp_path / "links_bad"))
    assert spark.read.parquet(str(tmp_path / "links_bad")).count() == 1
    parsed = text.parse_edge_list(lines(spark, "q-links.txt", "1\t2\nbroken"))
    parsed.write_quarantine(str(tmp_path / "lines_bad"))
    assert [r["line"] for r in spark.read.parquet(str(tmp_path / "lines_bad")).collect()] == ["broken"]
