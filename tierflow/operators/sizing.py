"""Size checks that guard every explicit broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ceiling on the stored bytes behind a side that may be broadcast.  Compressed feeds take
# several times this in memory; past it the join shuffles and adaptive execution splits
# skewed partitions instead.
DEFAULT_BROADCAST_BYTES = 32 << 20


def stored_within(df: DataFrame, max_bytes: int) -> bool:
    """True when the tables that ``df`` is computed from hold no more than ``max_bytes`` together.

    Runs no job: the sizes are those of the files each scan would read.  Spark's own estimate
    for the result of a join multiplies the sizes of its sides, which is far too much for keyed
    tables.  Input of unknown size counts as large.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size()))
    return sum(sizes) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its input is proven small; else leave the join to a shuffle."""
    return F.broadcast(df) if stored_within(df, max_bytes) else df
