"""Top-k overall and top-n within groups.

``top_k`` is ``orderBy(...).limit(k)``, which Spark runs as a per-partition top-k followed by one
merge of at most ``k`` rows per partition (``TakeOrderedAndProject``), so no full sort happens.

``top_n_per_group`` filters a rank column computed over a window.  For small ``n`` Spark inserts a
``WindowGroupLimit`` on both sides of the shuffle: each map task forwards at most the first ``n``
rows (plus ties for ``rank``) of every group, so a group that holds a third of all rows still sends
only a handful of rows across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANKERS = {"rank": F.rank, "row_number": F.row_number, "dense_rank": F.dense_rank}


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in the given order."""
    return df.orderBy(*order_by).limit(k)


def with_rank(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    rank_col: str,
    method: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: ``rank`` (ties share, gaps after) or ``row_number`` within each partition."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, RANKERS[method]().over(w))


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[str | Column],
    order_by: Sequence[Column],
    n: int,
    rank_col: str,
    method: str = "rank",
) -> DataFrame:
    """Rows whose rank within their group is at most ``n``; ``rank`` keeps ties, ``row_number`` not."""
    return with_rank(df, partition_by, order_by, rank_col, method).where(F.col(rank_col) <= n)
