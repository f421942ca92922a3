"""Delivery risk dashboards and data checks.

Three different notions of "late" exist in the data: the status text ignoring case, the exact status
``Late delivery``, and the carrier's ``late_delivery_risk`` flag (which disagrees with the status on
some rows).  Each analysis names the one it uses; :func:`late_definition_reconciliation` compares them.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import exact_mean2, money_sum, ratio2
from orderlens.functions.text import format_money, late_any_case, late_exact
from orderlens.sources.star import Star


def _mode_dashboard(star: Star) -> DataFrame:
    joined = star.joined("shipment")
    return joined.groupBy("shipping_mode").agg(
        F.sum("order_item_quantity").cast("bigint").alias("total_order_items"),
        exact_mean2("days_for_shipping_real").alias("avg_shipping_days"),
        money_sum("sales").alias("total_revenue"),
        F.count_if(F.col("late_delivery_risk")).alias("late_delivery_count"),
        F.count(F.lit(1)).alias("__rows"),
    ).withColumn("late_delivery_rate", ratio2(F.col("late_delivery_count"), F.col("__rows")))


_COLUMNS = [
    "shipping_mode", "total_order_items", "avg_shipping_days", "total_revenue",
    "late_delivery_count", "late_delivery_rate", "risk_flag",
]


def delivery_risk_rounded_rate(star: Star, days: int = 4, rate: float = 0.30) -> DataFrame:
    """Per shipping mode; ``Risky`` when rounded mean days > ``days`` or the rounded late share > ``rate``."""
    d = _mode_dashboard(star)
    risky = (F.col("avg_shipping_days") > days) | (F.col("late_delivery_rate") > F.lit(Decimal(str(rate))))
    return d.withColumn("risk_flag", F.when(risky, "Risky").otherwise("Safe")).select(*_COLUMNS)


def delivery_risk_exact_rate(star: Star, days: int = 4, rate: float = 0.30) -> DataFrame:
    """As :func:`delivery_risk_rounded_rate`, but the late share is tested unrounded (exactly)."""
    d = _mode_dashboard(star)
    exact_share_over = F.col("late_delivery_count") > F.lit(Decimal(str(rate))) * F.col("__rows")
    risky = (F.col("avg_shipping_days") > days) | exact_share_over
    return d.withColumn("risk_flag", F.when(risky, "Risky").otherwise("Safe")).select(*_COLUMNS)


def product_join_count(star: Star) -> DataFrame:
    """Rows of the fact-product inner join, counted from per-key row counts (one row per product key)."""
    per_key = star.fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("n"))
    joined = per_key.join(star.product.select("product_key"), "product_key")
    return joined.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("count"))


def repeated_product_keys(star: Star) -> DataFrame:
    """Product keys on more than one fact row, with their row counts."""
    return star.fact.groupBy("product_key").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def risk_status_pairs(star: Star) -> DataFrame:
    """Distinct (late flag, status) pairs; NULL is a value in either column."""
    return star.fact.select("late_delivery_risk", "delivery_status").distinct()


def shipping_mode_sales_formatted(star: Star) -> DataFrame:
    """Revenue per shipping mode as display text with thousands separators."""
    per = star.joined("shipment").groupBy("shipping_mode").agg(F.sum("sales").alias("s"))
    return per.select("shipping_mode", format_money(F.col("s")).alias("sales"))


def late_definition_reconciliation(star: Star) -> DataFrame:
    """Per shipping mode, items counted late under each definition and where the definitions disagree."""
    any_case = F.coalesce(late_any_case(), F.lit(False))
    flag = F.coalesce(F.col("late_delivery_risk"), F.lit(False))
    return star.joined("shipment").groupBy("shipping_mode").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(any_case).alias("late_by_status_any_case"),
        F.count_if(F.coalesce(late_exact(), F.lit(False))).alias("late_by_status_exact"),
        F.count_if(flag).alias("late_by_flag"),
        F.count_if(flag & ~any_case).alias("flag_without_status"),
        F.count_if(any_case & ~flag).alias("status_without_flag"),
    )


def late_delivery_by_lane(star: Star, rate: float = 0.30) -> DataFrame:
    """Per (shipping mode, order country): items, flagged items, their share, and both risk rules.

    ``risky_rounded`` tests the share rounded to cents against ``rate``; ``risky_exact`` tests the
    unrounded share (``flagged > rate * items``), so a share just above the rate shows the difference.
    """
    lanes = star.joined("shipment", "location").groupBy("shipping_mode", "order_country").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("late_delivery_risk")).alias("late_items"),
    )
    threshold = F.lit(Decimal(str(rate)))
    share = ratio2(F.col("late_items"), F.col("items"))
    return lanes.select(
        "shipping_mode", "order_country", "items", "late_items",
        share.alias("late_share"),
        (share > threshold).alias("risky_rounded"),
        (F.col("late_items") > threshold * F.col("items")).alias("risky_exact"),
    )


# DuckDB statements of the same results, used by the tests.

LATE_DELIVERY_BY_LANE_SQL = f"""
SELECT shipping_mode, order_country, items, late_items, late_share,
       late_share > 0.30 AS risky_rounded, late_items * 100 > 30 * items AS risky_exact
FROM (SELECT s.shipping_mode, l.order_country, count(*) AS items,
             count(*) FILTER (WHERE f.late_delivery_risk) AS late_items,
             {duck.ratio2('count(*) FILTER (WHERE f.late_delivery_risk)', 'count(*)', num_scale=0)} AS late_share
      FROM fact_order_item f
      JOIN dim_shipment s ON f.shipment_key = s.shipment_key
      JOIN dim_order_location l ON f.order_location_key = l.order_location_key
      GROUP BY s.shipping_mode, l.order_country)
"""

_MODE_DASHBOARD = f"""
SELECT s.shipping_mode,
       CAST(sum(f.order_item_quantity) AS BIGINT) AS total_order_items,
       {duck.ratio2('sum(f.days_for_shipping_real)', 'count(f.days_for_shipping_real)', num_scale=0)}
         AS avg_shipping_days,
       CAST(sum(f.sales) AS DECIMAL(28,2)) AS total_revenue,
       count(*) FILTER (WHERE f.late_delivery_risk) AS late_delivery_count,
       {duck.ratio2('count(*) FILTER (WHERE f.late_delivery_risk)', 'count(*)', num_scale=0)} AS late_delivery_rate,
       count(*) AS n
FROM fact_order_item f JOIN dim_shipment s ON f.shipment_key = s.shipment_key
GROUP BY s.shipping_mode
"""

DELIVERY_RISK_ROUNDED_RATE_SQL = f"""
SELECT shipping_mode, total_order_items, avg_shipping_days, total_revenue, late_delivery_count,
       late_delivery_rate,
       CASE WHEN avg_shipping_days > 4 OR late_delivery_rate > 0.30 THEN 'Risky' ELSE 'Safe' END AS risk_flag
FROM ({_MODE_DASHBOARD})
"""

DELIVERY_RISK_EXACT_RATE_SQL = f"""
SELECT shipping_mode, total_order_items, avg_shipping_days, total_revenue, late_delivery_count,
       late_delivery_rate,
       CASE WHEN avg_shipping_days > 4 OR late_delivery_count * 100 > 30 * n THEN 'Risky' ELSE 'Safe' END
         AS risk_flag
FROM ({_MODE_DASHBOARD})
"""

PRODUCT_JOIN_COUNT_SQL = """
SELECT count(*) AS count FROM fact_order_item f JOIN dim_product p ON f.product_key = p.product_key
"""

REPEATED_PRODUCT_KEYS_SQL = """
SELECT product_key, count(*) AS count FROM fact_order_item GROUP BY product_key HAVING count(*) > 1
"""

RISK_STATUS_PAIRS_SQL = "SELECT DISTINCT late_delivery_risk, delivery_status FROM fact_order_item"

SHIPPING_MODE_SALES_FORMATTED_SQL = f"""
SELECT shipping_mode, {duck.format_money('t')} AS sales FROM (
  SELECT s.shipping_mode, sum(f.sales) AS t
  FROM fact_order_item f JOIN dim_shipment s ON f.shipment_key = s.shipment_key GROUP BY s.shipping_mode)
"""

LATE_DEFINITION_RECONCILIATION_SQL = """
SELECT s.shipping_mode, count(*) AS items,
       count(*) FILTER (WHERE f.delivery_status ILIKE 'late delivery') AS late_by_status_any_case,
       count(*) FILTER (WHERE f.delivery_status = 'Late delivery') AS late_by_status_exact,
       count(*) FILTER (WHERE f.late_delivery_risk) AS late_by_flag,
       count(*) FILTER (WHERE f.late_delivery_risk AND NOT coalesce(f.delivery_status ILIKE 'late delivery', false))
         AS flag_without_status,
       count(*) FILTER (WHERE f.delivery_status ILIKE 'late delivery' AND NOT coalesce(f.late_delivery_risk, false))
         AS status_without_flag
FROM fact_order_item f JOIN dim_shipment s ON f.shipment_key = s.shipment_key
GROUP BY s.shipping_mode
"""
