"""Join sides that are nearly always tiny, but that nothing keeps tiny."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 20_000


def broadcast_if_small(side: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` with a broadcast hint if it has at most ``rows`` narrow rows, which
    are counted first; otherwise as it is, for a join by shuffle."""
    return F.broadcast(side) if side.limit(rows + 1).count() <= rows else side
