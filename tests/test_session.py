"""Independent runs go on at once."""

from __future__ import annotations

from threading import Barrier

from linkrank.session import side_by_side


def test_functions_run_at_once(spark):
    # Each function waits until the other has begun.
    both = Barrier(2, timeout=30)

    def rows(n: int) -> int:
        both.wait()
        return spark.range(n).count()

    assert side_by_side(spark, {"a": lambda: rows(3), "b": lambda: rows(5)}) == {"a": 3, "b": 5}
    assert side_by_side(spark, {}) == {}
