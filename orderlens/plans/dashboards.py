"""Monthly KPI dashboards per market or customer segment.

Each dashboard aggregates in stages: fact rows (with the small location and date dimensions attached
on the map side) are reduced to one row per month and member (customer, product name or shipping
mode), and the month's figures and its best member come from those rows.  The best member is picked
by an aggregate over a struct rather than a ranked window, so no window or second join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import MONEY, money_sum, ratio2
from orderlens.functions.text import late_exact
from orderlens.operators.aggregates import top_member
from orderlens.sources.star import Star

_MONTH = ["market", "year", "month", "month_name"]


def executive_kpi(star: Star) -> DataFrame:
    """Per market and month: revenue, orders, order value, late items, best customer, revenue rank.

    One grouping-sets aggregation produces both the per-customer rows (revenue, late items, statuses)
    and the per-order rows (for the distinct order count) from a single scan and shuffle; the month's
    figures are then summed from the customer rows and counted from the order rows.
    """
    joined = star.joined("location", "date")
    sets = joined.groupingSets([[*_MONTH, "customer_key"], [*_MONTH, "order_id"]], *_MONTH, "customer_key", "order_id")
    parts = sets.agg(
        F.sum("sales").alias("rev"),
        F.count_if(F.coalesce(late_exact(), F.lit(False))).alias("late"),
        F.count("delivery_status").alias("deliveries"),
        F.grouping("customer_key").alias("is_order_row"),
    )
    customer_row = F.col("is_order_row") == 0
    out = parts.groupBy(*_MONTH).agg(
        F.sum(F.when(customer_row, F.col("rev"))).cast(MONEY).alias("monthly_revenue"),
        F.count(F.when(~customer_row, F.col("order_id"))).alias("customer_orders"),
        F.sum(F.when(customer_row, F.col("late"))).cast("bigint").alias("late_delivery_count"),
        F.sum(F.when(customer_row, F.col("deliveries"))).cast("bigint").alias("total_deliveries"),
        F.max(F.when(customer_row, F.col("rev"))).cast(MONEY).alias("top_customer_revenue"),
    )
    w = Window.partitionBy("market").orderBy(F.col("monthly_revenue").desc_nulls_first(), "year", "month")
    return out.select(
        "market", "year", "month_name", "month", "monthly_revenue", "customer_orders",
        ratio2(F.col("monthly_revenue"), F.col("customer_orders")).alias("avg_order_value"),
        "late_delivery_count", "total_deliveries", "top_customer_revenue",
        F.row_number().over(w).alias("ranking"),
    ).orderBy("market", "year", "month")


def monthly_product_kpi(star: Star, distinct_orders: bool = False) -> DataFrame:
    """Per market and month: order counts, revenue and the best product name.

    By default ``total_orders`` sums each product name's distinct orders, so an order with two
    product names counts twice; ``distinct_orders=True`` counts the month's distinct orders instead.
    Both counts come from one grouping-sets aggregation (one scan, one shuffle): per (month, product
    name, order) and per (month, order).
    """
    # Items are joined to products directly: a pre-aggregation would have to keep the order id for the
    # distinct order count, so it would hardly reduce the rows and only add a shuffle.
    joined = star.joined("location", "date", "product")
    sets = [[*_MONTH, "product_name", "order_id"]] + ([[*_MONTH, "order_id"]] if distinct_orders else [])
    parts = joined.groupingSets(sets, *_MONTH, "product_name", "order_id").agg(
        F.sum("sales").alias("rev"), F.grouping("product_name").alias("is_order_row")
    )
    product_rows = parts.where(F.col("is_order_row") == 0)
    per_product = product_rows.groupBy(*_MONTH, "product_name").agg(
        F.sum("rev").alias("product_revenue"),
        F.count("order_id").alias("product_orders"),
    )
    out = per_product.groupBy(*_MONTH).agg(
        F.sum("product_orders").cast("bigint").alias("total_orders"),
        money_sum("product_revenue").alias("revenue"),
        top_member("product_revenue", "product_name").alias("top"),
    )
    if distinct_orders:
        orders = parts.where(F.col("is_order_row") == 1).groupBy(*_MONTH).agg(
            F.count("order_id").alias("month_orders")
        )
        out = out.join(orders, _MONTH).withColumn("total_orders", F.col("month_orders"))
    return out.select(
        "market", "year", "month_name", "total_orders", "revenue",
        F.col("top.product_name").alias("top_product_name"),
        F.col("top.value").cast(MONEY).alias("top_product_revenue"),
    )


def monthly_shipping_kpi(star: Star) -> DataFrame:
    """Per market and month: revenue, item days and late items per mode order, and the top mode."""
    joined = star.joined("location", "date", "shipment")
    per_order = joined.groupBy(*_MONTH, "shipping_mode", "order_id").agg(
        F.sum("days_for_shipping_real").alias("days"),
        F.sum("sales").alias("rev"),
        F.count_if(F.coalesce(late_exact(), F.lit(False))).alias("late"),
    )
    per_mode = per_order.groupBy(*_MONTH, "shipping_mode").agg(
        F.sum("days").alias("days"),
        F.sum("rev").alias("rev"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("late").alias("late"),
    )
    out = per_mode.groupBy(*_MONTH).agg(
        money_sum("rev").alias("revenue"),
        F.sum("days").alias("days"),
        F.sum("orders").alias("orders"),
        F.sum("late").alias("late"),
        top_member("rev", "shipping_mode").alias("top"),
    )
    return out.select(
        "market", "year", "month_name", "revenue",
        ratio2(F.col("days"), F.col("orders")).alias("avg_shipping_days"),
        ratio2(F.col("late"), F.col("orders")).alias("late_delivery_rate"),
        F.col("top.shipping_mode").alias("top_shipping_mode"),
        F.col("top.value").cast(MONEY).alias("top_shipping_mode_revenue"),
    ).orderBy("year", "market", "month_name")


def customer_segment_kpi(star: Star) -> DataFrame:
    """Per segment and month: revenue, buying customers, revenue per customer and the top customer."""
    # Dates are attached in the map stage, so items are reduced to one row per customer and month
    # before the join to the growing customer dimension.
    month = ["year", "month", "month_name"]
    pre = star.joined("date").groupBy("customer_key", *month).agg(F.sum("sales").alias("s"))
    joined = star.joined("customer", fact=pre)
    keys = ["year", "month", "month_name", "customer_segment"]
    per_customer = joined.groupBy(*keys, "customer_key").agg(F.sum("s").alias("customer_rev"))
    out = per_customer.groupBy(*keys).agg(
        money_sum("customer_rev").alias("revenue"),
        F.count(F.lit(1)).alias("customer_count"),
        top_member("customer_rev", "customer_key").alias("top"),
    )
    return out.select(
        "year", "month", "month_name", "customer_segment", "revenue", "customer_count",
        ratio2(F.col("revenue"), F.col("customer_count")).alias("avg_revenue_per_customer"),
        F.col("top.customer_key").alias("top_customer_key"),
        F.col("top.value").cast(MONEY).alias("top_customer_revenue"),
    ).orderBy("year", "month", F.col("customer_segment").asc_nulls_last())


def monthly_late_delivery_rate(star: Star) -> DataFrame:
    """Per market and month: items with a status, exact-status late items, their share, mean days."""
    joined = star.joined("location", "date")
    out = joined.groupBy("market", "year", "month").agg(
        F.count("delivery_status").alias("items"),
        F.count_if(F.coalesce(late_exact(), F.lit(False))).alias("late_items"),
        F.sum("days_for_shipping_real").alias("d"),
        F.count("days_for_shipping_real").alias("dn"),
    )
    return out.select(
        "market", "year", "month", "items", "late_items",
        ratio2(F.col("late_items"), F.col("items")).alias("late_delivery_rate"),
        ratio2(F.col("d"), F.col("dn")).alias("avg_shipping_days"),
    )


# DuckDB statements of the same results, used by the tests.

_JOINED = """
FROM fact_order_item f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
"""

EXECUTIVE_KPI_SQL = f"""
WITH m AS (
  SELECT l.market, d.year, d.month_name, d.month,
         CAST(sum(f.sales) AS DECIMAL(28,2)) AS monthly_revenue,
         count(DISTINCT f.order_id) AS customer_orders,
         count(*) FILTER (WHERE f.delivery_status = 'Late delivery') AS late_delivery_count,
         count(f.delivery_status) AS total_deliveries
  {_JOINED} GROUP BY ALL),
c AS (
  SELECT l.market, d.year, d.month, f.customer_key, sum(f.sales) AS r {_JOINED} GROUP BY ALL),
b AS (SELECT market, year, month, CAST(max(r) AS DECIMAL(28,2)) AS top_customer_revenue FROM c GROUP BY ALL)
SELECT m.market, m.year, m.month_name, m.month, m.monthly_revenue, m.customer_orders,
       {duck.ratio2('m.monthly_revenue', 'm.customer_orders')} AS avg_order_value,
       m.late_delivery_count, m.total_deliveries, b.top_customer_revenue,
       CAST(row_number() OVER (PARTITION BY m.market ORDER BY m.monthly_revenue DESC NULLS FIRST, m.year, m.month)
            AS INTEGER) AS ranking
FROM m JOIN b USING (market, year, month)
ORDER BY m.market, m.year, m.month
"""

MONTHLY_PRODUCT_KPI_SQL = f"""
WITH p AS (
  SELECT l.market, d.year, d.month, d.month_name, pr.product_name,
         sum(f.sales) AS r, count(DISTINCT f.order_id) AS o
  {_JOINED} JOIN dim_product pr ON f.product_key = pr.product_key
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY market, year, month
                                   ORDER BY r DESC NULLS FIRST, product_name DESC) AS k FROM p)
SELECT market, year, month_name, CAST(sum(o) AS BIGINT) AS total_orders,
       CAST(sum(r) AS DECIMAL(28,2)) AS revenue,
       max(CASE WHEN k = 1 THEN product_name END) AS top_product_name,
       CAST(max(CASE WHEN k = 1 THEN r END) AS DECIMAL(28,2)) AS top_product_revenue
FROM r GROUP BY market, year, month, month_name
"""

MONTHLY_SHIPPING_KPI_SQL = f"""
WITH m AS (
  SELECT l.market, d.year, d.month, d.month_name, s.shipping_mode,
         sum(f.days_for_shipping_real) AS days, sum(f.sales) AS r, count(DISTINCT f.order_id) AS o,
         count(*) FILTER (WHERE f.delivery_status = 'Late delivery') AS late
  {_JOINED} JOIN dim_shipment s ON f.shipment_key = s.shipment_key
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY market, year, month
                                   ORDER BY r DESC NULLS FIRST, shipping_mode DESC) AS k FROM m)
SELECT market, year, month_name, CAST(sum(r) AS DECIMAL(28,2)) AS revenue,
       {duck.ratio2('sum(days)', 'sum(o)', num_scale=0)} AS avg_shipping_days,
       {duck.ratio2('sum(late)', 'sum(o)', num_scale=0)} AS late_delivery_rate,
       max(CASE WHEN k = 1 THEN shipping_mode END) AS top_shipping_mode,
       CAST(max(CASE WHEN k = 1 THEN r END) AS DECIMAL(28,2)) AS top_shipping_mode_revenue
FROM r GROUP BY market, year, month, month_name
ORDER BY year, market, month_name
"""

CUSTOMER_SEGMENT_KPI_SQL = """
WITH c AS (
  SELECT d.year, d.month, d.month_name, cu.customer_segment, f.customer_key, sum(f.sales) AS r
  FROM fact_order_item f
  JOIN dim_customer cu ON f.customer_key = cu.customer_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY year, month, customer_segment
                                   ORDER BY r DESC NULLS FIRST, customer_key DESC) AS k FROM c)
SELECT year, month, month_name, customer_segment, CAST(sum(r) AS DECIMAL(28,2)) AS revenue,
       count(*) AS customer_count,
       RATIO AS avg_revenue_per_customer,
       max(CASE WHEN k = 1 THEN customer_key END) AS top_customer_key,
       CAST(max(CASE WHEN k = 1 THEN r END) AS DECIMAL(28,2)) AS top_customer_revenue
FROM k GROUP BY year, month, month_name, customer_segment
ORDER BY year, month, customer_segment
""".replace("RATIO", duck.ratio2("sum(r)", "count(*)"))

MONTHLY_LATE_DELIVERY_RATE_SQL = f"""
SELECT l.market, d.year, d.month, count(f.delivery_status) AS items,
       count(*) FILTER (WHERE f.delivery_status = 'Late delivery') AS late_items,
       {duck.ratio2("count(*) FILTER (WHERE f.delivery_status = 'Late delivery')", 'count(f.delivery_status)',
                    num_scale=0)} AS late_delivery_rate,
       {duck.ratio2('sum(f.days_for_shipping_real)', 'count(f.days_for_shipping_real)', num_scale=0)}
         AS avg_shipping_days
{_JOINED} GROUP BY l.market, d.year, d.month
"""
