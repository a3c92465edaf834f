"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows. Dimension and
# lookup tables here have a few hundred rows; anything larger is left to the
# planner (sort-merge join, re-planned by AQE at run time).
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it is small.

    The check counts at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; beyond the bound the join shuffles instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
