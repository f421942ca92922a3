"""Banding and per-customer sequences.

Item-level per-customer measures (the customer's total beside every item, running revenue by date,
the previous item's sales) are computed without a window over all of a customer's items, because one
customer may hold a large share of all rows:

* the customer's total is aggregated (map-side combined) and joined back;
* running revenue is summed per (customer, day), run over at most one row per day of the customer,
  and joined back on (customer, day);
* the previous item is found inside each (customer, day) segment, and the first item of a day takes
  the last item of the customer's previous day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import MONEY, amount, exact_mean2, money_sum
from orderlens.operators.joins import attach
from orderlens.operators.sequences import previous_in_sequence, running_total_by_segment
from orderlens.sources.star import Star


def _item_band(sales, high, medium):
    return F.when(sales >= amount(high), "high").when(sales >= amount(medium), "medium").otherwise("low")


def item_sales_bands(star: Star, high: float = 1000, medium: float = 500) -> DataFrame:
    """Every fact row labelled ``high`` / ``medium`` / ``low`` by sales (NULL sales is ``low``)."""
    f = star.fact
    return f.select("order_id", "order_item_id", "sales", _item_band(F.col("sales"), high, medium).alias("sales_category"))


def item_sales_band_counts(star: Star, high: float = 1000, medium: float = 500) -> DataFrame:
    """Number of fact rows per sales band."""
    band = _item_band(F.col("sales"), high, medium).alias("category_sales")
    return star.fact.groupBy(band).agg(F.count(F.lit(1)).alias("count"))


def customer_value_segments(star: Star, high: float = 5000, medium: float = 2000) -> DataFrame:
    """Customers (NULL key is one) per revenue band: ``High value`` / ``Medium value`` / ``low value``."""
    per_customer = star.fact.groupBy("customer_key").agg(F.sum("sales").alias("revenue"))
    rev = F.col("revenue")
    band = (
        F.when(rev > amount(high), "High value")
        .when(rev.between(amount(medium), amount(high)), "Medium value")
        .otherwise("low value")
        .alias("customer_category")
    )
    return per_customer.groupBy(band).agg(F.count(F.lit(1)).alias("category_count"))


def items_with_customer_total(star: Star) -> DataFrame:
    """Every fact row beside its customer's total revenue (NULL customers share one total)."""
    f = star.fact
    totals = f.groupBy("customer_key").agg(money_sum("sales").alias("customer_sales"))
    return attach(f, totals, ["customer_key"]).select("order_id", "customer_key", "customer_sales")


def customer_running_sales(star: Star) -> DataFrame:
    """Every fact row with its customer's revenue up to and including the row's order date."""
    out = running_total_by_segment(star.fact, "customer_key", "order_date_key", "sales", "accumulative_sales_totals")
    return out.select("customer_key", F.col("accumulative_sales_totals").cast(MONEY))


def customer_previous_sale(star: Star) -> DataFrame:
    """Every fact row beside the sales of the customer's previous item and the difference.

    Items are ordered by order date, then item id, then load time.
    """
    out = previous_in_sequence(
        star.fact, "customer_key", "order_date_key", ["order_item_id", "loaded_at"], "sales", "previous_sales"
    )
    return out.select(
        "customer_key",
        "order_id",
        "order_date_key",
        "sales",
        "previous_sales",
        (F.col("sales") - F.col("previous_sales")).cast("decimal(19,2)").alias("sales_difference"),
    )


def status_shipping_risk(star: Star, days: int = 4) -> DataFrame:
    """Per status, the exact mean real shipping days (cents) and ``Risky`` when it exceeds ``days``."""
    per = star.fact.groupBy("delivery_status").agg(
        exact_mean2("days_for_shipping_real").alias("avg_shipping")
    )
    flag = F.when(F.col("avg_shipping") > days, "Risky").otherwise("Safe")
    return per.withColumn("risk_flag", flag)


# DuckDB statements of the same results, used by the tests.

ITEM_SALES_BANDS_SQL = """
SELECT order_id, order_item_id, sales,
       CASE WHEN sales >= 1000 THEN 'high' WHEN sales >= 500 THEN 'medium' ELSE 'low' END AS sales_category
FROM fact_order_item
"""

ITEM_SALES_BAND_COUNTS_SQL = f"""
SELECT sales_category AS category_sales, count(*) AS count FROM ({ITEM_SALES_BANDS_SQL}) GROUP BY 1
"""

CUSTOMER_VALUE_SEGMENTS_SQL = """
SELECT CASE WHEN r > 5000 THEN 'High value' WHEN r BETWEEN 2000 AND 5000 THEN 'Medium value'
            ELSE 'low value' END AS customer_category,
       count(*) AS category_count
FROM (SELECT customer_key, sum(sales) AS r FROM fact_order_item GROUP BY customer_key)
GROUP BY 1
"""

ITEMS_WITH_CUSTOMER_TOTAL_SQL = """
SELECT order_id, customer_key,
       CAST(sum(sales) OVER (PARTITION BY customer_key) AS DECIMAL(28,2)) AS customer_sales
FROM fact_order_item
"""

CUSTOMER_RUNNING_SALES_SQL = """
SELECT customer_key,
       CAST(sum(sales) OVER (PARTITION BY customer_key ORDER BY order_date_key
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS accumulative_sales_totals
FROM fact_order_item
"""

CUSTOMER_PREVIOUS_SALE_SQL = """
SELECT customer_key, order_id, order_date_key, sales, previous_sales,
       CAST(sales - previous_sales AS DECIMAL(19,2)) AS sales_difference
FROM (SELECT *, lag(sales) OVER (PARTITION BY customer_key
                                 ORDER BY order_date_key, order_item_id, loaded_at) AS previous_sales
      FROM fact_order_item)
"""

STATUS_SHIPPING_RISK_SQL = f"""
SELECT delivery_status, avg_shipping, CASE WHEN avg_shipping > 4 THEN 'Risky' ELSE 'Safe' END AS risk_flag
FROM (SELECT delivery_status,
             {duck.ratio2('sum(days_for_shipping_real)', 'count(days_for_shipping_real)', num_scale=0)} AS avg_shipping
      FROM fact_order_item GROUP BY delivery_status)
"""
