"""Size-checked broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tables derived from data are broadcast only below this many rows.
BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``max_rows`` rows, else leave it to a shuffle join."""
    return F.broadcast(df) if df.count() <= max_rows else df
