"""Joins against derived tables whose size is only known at run time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows a derived side may have to be broadcast (narrow rows: a few tens of bytes each).
BROADCAST_MAX_ROWS = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on: Sequence[str], how: str = "left",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``small`` to ``big``, broadcasting it only when it has at most ``max_rows`` rows.

    Counting ``small`` is one job over narrow rows; above the bound the join is left to a
    shuffle (with AQE splitting skewed partitions), so the broadcast never grows with the data.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), list(on), how)
    return big.join(small, list(on), how)
