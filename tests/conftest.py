"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and ``sf0.1``.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from linkrank.session import build_session, checkpoint_dir

TABLES = ("web_links", "graph_lines", "rank_lines", "run_ranks", "watch_nodes", "runs", "run_logs")


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    checkpoint_dir(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v)) if isinstance(v, float) else (1, str(v)) for v in row)


def assert_rows_match(got: list, want: list, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Compare two row multisets; doubles compare within a relative tolerance.

    Rows are matched after sorting on their non-double values, so ties in doubles cannot swap
    rows between the two sides.
    """
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def exact_part(row):
        return tuple("" if isinstance(v, float) else repr(_norm(v)) for v in row)

    got_s = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: (exact_part(r), _key(r)))
    want_s = sorted((tuple(_norm(v) for v in r) for r in want), key=lambda r: (exact_part(r), _key(r)))
    for g, w in zip(got_s, want_s):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (g, w)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (g, w)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (g, w)
            else:
                assert a == b, (g, w)
