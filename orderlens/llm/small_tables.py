"""Join small tables by broadcast only after measuring them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root

#: A measured table is sent to every executor up to this size; a larger one is joined by a shuffle.
MOST_BROADCAST_BYTES = 16 * 1024 * 1024


def stored(table: DataFrame) -> DataFrame:
    """Compute a table once and keep it in the shared checkpoint folder."""
    checkpoint_root(table.sparkSession)
    return table.checkpoint()


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """The table, computed once, with a broadcast hint if its rows as text take at most the size above."""
    kept = stored(table)
    size = kept.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(kept) if size <= MOST_BROADCAST_BYTES else kept
