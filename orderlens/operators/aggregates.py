"""Aggregation helpers: a group's best member, staged aggregation, latest row versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_member(value: str | Column, *members: str | Column) -> Column:
    """Aggregate picking the member with the largest ``value`` (NULL counts as largest).

    Returns a struct with fields ``value`` and the member columns; ties go to the largest member
    values, so the choice is deterministic.  Use it on pre-aggregated rows (one per member), where
    its sort-based aggregation handles few rows.
    """
    v = F.col(value) if isinstance(value, str) else value
    cols = [F.col(m) if isinstance(m, str) else m for m in members]
    return F.max(F.struct(v.isNull().alias("value_is_null"), v.alias("value"), *cols))


def staged(df: DataFrame, first_keys: Sequence[str], first_aggs: Sequence[Column],
           second_keys: Sequence[str], second_aggs: Sequence[Column]) -> DataFrame:
    """Aggregate, then aggregate the result (for example item -> order -> status)."""
    return df.groupBy(*first_keys).agg(*first_aggs).groupBy(*second_keys).agg(*second_aggs)


def latest_versions(df: DataFrame, key: str = "order_item_id", version: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version are identical copies, so any of them may be kept.  The filter on
    ``row_number() = 1`` lets Spark keep only each key's newest row before the shuffle as well.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("__version_rank", F.row_number().over(w)).where(
        F.col("__version_rank") == 1
    ).drop("__version_rank")
