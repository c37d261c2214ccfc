"""Joins whose small side is broadcast only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def join_checked(big: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` only if it has at most ``max_rows`` rows.

    Beyond the bound the join falls back to a shuffle join, where adaptive
    execution can still split skewed partitions. ``small`` should be a narrow
    key table (ids and a few attributes), never the wide side.
    """
    n = small.limit(max_rows + 1).count()
    return big.join(F.broadcast(small) if n <= max_rows else small, on=on, how=how)
