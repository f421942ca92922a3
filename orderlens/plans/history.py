"""Every past state of each order item, with the time for which it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.schemas import FACT_ORDER_ITEM
from orderlens.sources.star import Star

_VALUES = [name for name in FACT_ORDER_ITEM.names if name not in ("order_item_id", "loaded_at")]


def order_item_history(star: Star) -> DataFrame:
    """One row per version that changed anything, valid from its load until the next such version's.

    ``changed_columns`` names what differs from the version before, and is empty on an item's first.  The state as of
    a moment t is what has ``valid_from <= t`` and a ``valid_to`` that is after t or NULL.
    """
    versions = star.fact.dropDuplicates(["order_item_id", "loaded_at"])
    own = Window.partitionBy("order_item_id").orderBy("loaded_at")
    before = F.lag(F.struct(*_VALUES)).over(own)
    changed = F.array_compact(F.array(*(
        F.when(~F.col(name).eqNullSafe(F.col("before")[name]), F.lit(name)) for name in _VALUES)))
    states = versions.withColumn("before", before).withColumn(
        "changed_columns", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    states = states.where(F.col("before").isNull() | (F.size("changed_columns") > 0))
    return states.select("order_item_id", F.col("loaded_at").alias("valid_from"), F.lead("loaded_at").over(own).alias("valid_to"),
                         "changed_columns", *_VALUES)


# DuckDB statement of the same result, used by the tests.
_LISTED = ", ".join(f"CASE WHEN v.{name} IS DISTINCT FROM p.{name} THEN '{name}' END" for name in _VALUES)
ORDER_ITEM_HISTORY_SQL = f"""
WITH v AS (SELECT *, row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at) AS k FROM (SELECT DISTINCT * FROM fact_order_item)),
c AS (SELECT v.*, CASE WHEN p.k IS NULL THEN [] ELSE list_filter([{_LISTED}], lambda x: x IS NOT NULL) END AS changed_columns, p.k IS NULL AS first
      FROM v LEFT JOIN v p ON p.order_item_id = v.order_item_id AND p.k = v.k - 1)
SELECT order_item_id, loaded_at AS valid_from, lead(loaded_at) OVER (PARTITION BY order_item_id ORDER BY loaded_at) AS valid_to,
       array_to_string(changed_columns, ',') AS changed_columns, {", ".join(_VALUES)}
FROM c WHERE first OR len(changed_columns) > 0
"""
