"""How each market month's revenue changed after it was first reported.

Order items are loaded late and corrected, so a month's figures depend on when one looks.  Every version of an
item was the known one from the month it was loaded until the month a newer one was.  It therefore adds to its
market month once and is taken off once, and running totals of these changes give the figures as of any load month,
without a copy of the table for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numeric import MONEY, MONEY_DIFF
from orderlens.operators.catalog import compute_once
from orderlens.operators.joins import deal_out
from orderlens.sources.star import Star

_MONTH = ["market", "year", "month"]


def revenue_restatement(star: Star) -> DataFrame:
    """Revenue and orders of each (market, year, month) as known at the end of each load month (in UTC).

    A row appears for every load month at whose end at least one item of the market month was known.
    ``revenue_change`` is NULL on the first such row and where either revenue is NULL.
    """
    loaded = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    fact = star.fact.withColumn("known_month", F.trunc(loaded, "month"))
    state = ["order_id", "order_location_key", "order_date_key", "sales"]
    version, count = F.struct(*state), star.fact.count()
    items = deal_out(fact.select("order_item_id", "known_month", "loaded_at", *state), count, "order_item_id")
    versions = items.groupBy("order_item_id", "known_month").agg(F.max_by(version, "loaded_at").alias("version"))
    newer = F.lead("known_month").over(Window.partitionBy("order_item_id").orderBy("known_month"))
    spans = versions.select("version.*", "known_month", newer.alias("replaced"))

    # One change when a version becomes known and the opposite one when it is replaced.
    change = F.explode(F.array(F.struct(F.col("known_month").alias("known_month"), F.lit(1).alias("sign")),
                               F.struct(F.col("replaced").alias("known_month"), F.lit(-1).alias("sign"))))
    changes = star.joined("location", "date", fact=spans).select("order_id", *_MONTH, "sales", change.alias("change")).select(
        "order_id", *_MONTH, "sales", "change.*").where("known_month IS NOT NULL")
    # Each version makes up to two changes.
    per_order = deal_out(changes, 2 * count, "order_id", *_MONTH).groupBy("order_id", *_MONTH, "known_month").agg(
        F.sum("sign").alias("items"), F.sum(F.col("sign") * F.col("sales")).alias("revenue"),
        F.sum(F.when(F.col("sales").isNotNull(), F.col("sign"))).alias("sold"))
    # An order enters a market month with its first known item and leaves with the last.
    so_far = Window.partitionBy("order_id", *_MONTH).orderBy("known_month")
    items = F.sum("items").over(so_far)
    entered = (items > 0).cast("int") - (items - F.col("items") > 0).cast("int")
    deltas = compute_once(per_order.withColumn("orders", entered).groupBy(*_MONTH, "known_month").agg(
        *(F.sum(c).alias(c) for c in ("items", "revenue", "sold", "orders"))))

    months = fact.agg(F.collect_set("known_month")).scalar()
    ends = deltas.select(*_MONTH).distinct().select(*_MONTH, F.explode(months).alias("known_month"))
    upto = Window.partitionBy(*_MONTH).orderBy("known_month")
    known = ends.join(deltas, [*_MONTH, "known_month"], "left").select(
        *_MONTH, "known_month", *(F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("items", "revenue", "sold", "orders")))
    revenue = F.when(F.col("sold") > 0, F.col("revenue")).cast(MONEY)
    return known.where("items > 0").select(*_MONTH, "known_month", revenue.alias("known_revenue"), F.col("orders").alias("known_orders")).withColumn(
        "revenue_change", (F.col("known_revenue") - F.lag("known_revenue").over(upto)).cast(MONEY_DIFF))


# DuckDB statement of the same result, used by the tests: the table is really looked at as of every load month.
REVENUE_RESTATEMENT_SQL = """
WITH v AS (SELECT *, CAST(date_trunc('month', loaded_at) AS DATE) AS m FROM fact_order_item),
k AS (
  SELECT e.m AS known_month, v.* EXCLUDE (m) FROM (SELECT DISTINCT m FROM v) e JOIN v ON v.m <= e.m
  QUALIFY row_number() OVER (PARTITION BY e.m, order_item_id ORDER BY loaded_at DESC) = 1),
r AS (
  SELECT l.market, d.year, d.month, k.known_month, CAST(sum(k.sales) AS DECIMAL(28,2)) AS known_revenue,
         count(DISTINCT k.order_id) AS known_orders
  FROM k JOIN dim_order_location l ON k.order_location_key = l.order_location_key
  JOIN dim_date d ON k.order_date_key = d.date_key GROUP BY ALL)
SELECT *, CAST(known_revenue - lag(known_revenue) OVER (PARTITION BY market, year, month ORDER BY known_month)
          AS DECIMAL(29,2)) AS revenue_change FROM r
"""
