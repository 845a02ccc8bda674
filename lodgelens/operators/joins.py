"""Join helpers that broadcast a side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgelens.session import checkpoint_root

# Default ceilings for a side we are willing to broadcast.  Dimension tables
# here (manifest, file deliveries, tract cells, income) stay far below them.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 512 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       row_bytes: Column | None = None,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` hinted for broadcast if it is proven small, else unchanged (see ``size_checked``)."""
    return size_checked(df, max_rows, row_bytes, max_bytes)[0]


def size_checked(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                 row_bytes: Column | None = None,
                 max_bytes: int = DEFAULT_BROADCAST_BYTES) -> tuple[DataFrame, bool]:
    """Return ``df`` hinted for broadcast if it is proven small, else unchanged.

    With ``row_bytes`` (an estimate of each row's in-memory size, for rows
    carrying arrays) the summed estimate must also stay within ``max_bytes``.
    The side is written with ``checkpoint()``, so the check and the join share
    one computation and nothing stays cached that later input could outdate.
    Beyond the bound the plain DataFrame is returned: Spark then plans a
    shuffled join and adaptive execution splits skewed partitions.  The
    second value says whether the side was proven small.
    """
    checkpoint_root(df.sparkSession)
    df = df.checkpoint()
    n, size = df.agg(F.count(F.lit(1)), F.sum(F.lit(0) if row_bytes is None else row_bytes)).first()
    small = n <= max_rows and (size or 0) <= max_bytes
    return (F.broadcast(df) if small else df), small
