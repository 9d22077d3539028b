"""Joining a large input with a side that is small only by the shape of the data, never by assumption."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.session import checkpoint_root

# Largest side, in rows, that is broadcast to every executor; beyond it the join shuffles both sides.
MAX_BROADCAST_ROWS = 2_000_000


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it read from there.

    This cuts the lineage, so later stages (and a lost executor) re-read the files instead of recomputing
    the input, and counting the result becomes cheap.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after counting it.

    ``small`` is materialized first; when it holds at most ``max_broadcast_rows`` rows it is broadcast and
    ``big`` is not shuffled, otherwise the join is left to a shuffle join.
    """
    small = materialize(small)
    if small.count() <= max_broadcast_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)
