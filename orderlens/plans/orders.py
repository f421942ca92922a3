"""Order, status and product aggregates over the fact rows.

Orders are not a table: an order's total is the sum of its items' sales.  Every aggregation here is a
partial aggregation before the shuffle and a final one after it, so the shuffle carries one row per
key and map task, however skewed the keys are.  Means are exact (sum and count, one exact division to
cents) rather than floating-point averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import MONEY, amount, exact_mean2, money_sum, ratio2
from orderlens.functions.text import late_any_case
from orderlens.operators.aggregates import staged
from orderlens.operators.topk import top_k
from orderlens.sources.star import Star


def order_totals(star: Star, name: str = "total_sales") -> DataFrame:
    """One row per ``order_id``: the sum of its non-NULL sales (NULL if it has none)."""
    return star.fact.groupBy("order_id").agg(money_sum("sales").alias(name))


def top_late_orders(star: Star, k: int = 55) -> DataFrame:
    """Revenue per (order, status as stored) among late-status items; the ``k`` largest."""
    late = star.fact.where(late_any_case())
    totals = late.groupBy("order_id", "delivery_status").agg(money_sum("sales").alias("total_sales"))
    order = [F.col("total_sales").desc_nulls_first(), F.col("order_id"), F.col("delivery_status")]
    return top_k(totals, k, order).select("order_id", "total_sales", "delivery_status")


def total_sales(star: Star) -> DataFrame:
    """Overall revenue; NULL for an empty table or when every sales value is NULL."""
    return star.fact.agg(money_sum("sales").alias("total_sales"))


def revenue_by_status(star: Star) -> DataFrame:
    """Revenue per delivery status value (NULL status is one group)."""
    return star.fact.groupBy("delivery_status").agg(money_sum("sales").alias("revenue"))


def order_item_count(star: Star) -> DataFrame:
    """Number of fact rows with an order item id (not a distinct count)."""
    return star.fact.agg(F.count("order_item_id").alias("count"))


def top_orders_by_revenue(star: Star, k: int = 20) -> DataFrame:
    """The ``k`` orders with the most revenue; NULL totals count as largest."""
    totals = order_totals(star, "tot_sales_per_order")
    return top_k(totals, k, [F.col("tot_sales_per_order").desc_nulls_first(), F.col("order_id")])


def lowest_avg_item_sales_orders(star: Star, k: int = 20) -> DataFrame:
    """The ``k`` orders with the smallest mean item sales, rounded to cents."""
    means = star.fact.groupBy("order_id").agg(ratio2(F.sum("sales"), F.count("sales")).alias("average_sales"))
    return top_k(means, k, [F.col("average_sales").asc_nulls_last(), F.col("order_id")])


def orders_over_revenue(star: Star, over: float = 1000, column: str = "total_sales") -> DataFrame:
    """Every order whose revenue exceeds ``over``; ``column`` names the revenue column."""
    return order_totals(star, column).where(F.col(column) > amount(over))


def status_totals(star: Star) -> DataFrame:
    return star.fact.groupBy("delivery_status").agg(money_sum("sales").alias("total_sales"))


def top_statuses_by_revenue(star: Star, over: float = 10000, k: int = 5) -> DataFrame:
    """Statuses with revenue above ``over``, the ``k`` largest first."""
    kept = status_totals(star).where(F.col("total_sales") > amount(over))
    return top_k(kept, k, [F.col("total_sales").desc_nulls_first(), F.col("delivery_status")])


def statuses_over_revenue(star: Star, over: float = 100000) -> DataFrame:
    """Every status with revenue above ``over``."""
    return status_totals(star).where(F.col("total_sales") > amount(over))


def average_order_value(star: Star) -> DataFrame:
    """Mean of the non-NULL order totals, exact and rounded to cents."""
    t = order_totals(star)
    return t.agg(ratio2(F.sum("total_sales"), F.count("total_sales")).alias("average_order_value"))


def max_order_value(star: Star) -> DataFrame:
    """The largest order total."""
    return order_totals(star).agg(F.max("total_sales").cast(MONEY).alias("max_order_value"))


def min_order_value(star: Star) -> DataFrame:
    """The smallest order total."""
    return order_totals(star).agg(F.min("total_sales").cast(MONEY).alias("min_order_value"))


def orders_above_average(star: Star, k: int = 50) -> DataFrame:
    """Orders whose total is strictly above the unrounded mean order total, the ``k`` largest.

    ``total > sum / count`` is tested as ``total * count > sum``, which is exact.  The sum and count
    come from one scalar subquery over the same order totals, whose shuffle Spark reuses.
    """
    totals = order_totals(star, "total_orders")
    overall = totals.agg(F.struct(F.sum("total_orders").alias("s"), F.count("total_orders").alias("n")))
    stats = overall.scalar()
    above = totals.where(F.col("total_orders") * stats.getField("n") > stats.getField("s"))
    return top_k(above, k, [F.col("total_orders").desc_nulls_first(), F.col("order_id")])


def avg_order_value_by_status(star: Star) -> DataFrame:
    """Per status, the exact mean of (order, status) revenue totals, largest first."""
    out = staged(
        star.fact,
        ["order_id", "delivery_status"], [F.sum("sales").alias("t")],
        ["delivery_status"], [ratio2(F.sum("t"), F.count("t")).alias("avg_order_value")],
    )
    return out.orderBy(F.col("avg_order_value").desc_nulls_first(), F.col("delivery_status"))


def product_quantities(star: Star) -> DataFrame:
    return star.fact.groupBy("product_key").agg(
        F.sum("order_item_quantity").cast("bigint").alias("average_quantity")
    )


def top_products_by_quantity(star: Star, k: int = 30, measure: str = "total") -> DataFrame:
    """The ``k`` products with the most units; the column keeps the name ``average_quantity``.

    With one row per product its "average" is the product's total, which is what the column holds by
    default; ``measure="mean"`` ranks by the exact mean quantity per item row instead (in cents).
    """
    if measure == "total":
        q = product_quantities(star)
    elif measure == "mean":
        q = star.fact.groupBy("product_key").agg(exact_mean2("order_item_quantity").alias("average_quantity"))
    else:
        raise ValueError(f"unknown measure {measure!r}")
    return top_k(q, k, [F.col("average_quantity").desc_nulls_first(), F.col("product_key")])


def avg_product_quantity(star: Star) -> DataFrame:
    """Exact mean of the per-product unit totals, rounded to cents."""
    q = product_quantities(star)
    return q.agg(ratio2(F.sum("average_quantity"), F.count("average_quantity")).alias("average_quantity"))


# DuckDB statements of the same results, used by the tests.

_ORDER_TOTALS = "SELECT order_id, CAST(sum(sales) AS DECIMAL(28,2)) AS t FROM fact_order_item GROUP BY order_id"

TOP_LATE_ORDERS_SQL = """
SELECT order_id, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales, delivery_status
FROM fact_order_item WHERE delivery_status ILIKE 'late delivery'
GROUP BY order_id, delivery_status
ORDER BY total_sales DESC NULLS FIRST, order_id, delivery_status LIMIT 55
"""

TOTAL_SALES_SQL = "SELECT CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales FROM fact_order_item"

REVENUE_BY_STATUS_SQL = """
SELECT delivery_status, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue FROM fact_order_item GROUP BY delivery_status
"""

ORDER_ITEM_COUNT_SQL = "SELECT count(order_item_id) AS count FROM fact_order_item"

TOP_ORDERS_BY_REVENUE_SQL = f"""
SELECT order_id, t AS tot_sales_per_order FROM ({_ORDER_TOTALS})
ORDER BY t DESC NULLS FIRST, order_id LIMIT 20
"""

TOP5_ORDERS_SQL = TOP_ORDERS_BY_REVENUE_SQL.replace("LIMIT 20", "LIMIT 5")

LOWEST_AVG_ITEM_SALES_ORDERS_SQL = f"""
SELECT order_id, {duck.ratio2('sum(sales)', 'count(sales)')} AS average_sales
FROM fact_order_item GROUP BY order_id
ORDER BY average_sales ASC NULLS LAST, order_id LIMIT 20
"""

ORDERS_OVER_REVENUE_SQL = f"SELECT order_id, t AS total_sales FROM ({_ORDER_TOTALS}) WHERE t > 1000"

ORDERS_OVER_2000_SQL = f"SELECT order_id, t AS total_orders FROM ({_ORDER_TOTALS}) WHERE t > 2000"

_STATUS_TOTALS = (
    "SELECT delivery_status, CAST(sum(sales) AS DECIMAL(28,2)) AS total_sales "
    "FROM fact_order_item GROUP BY delivery_status"
)

TOP_STATUSES_BY_REVENUE_SQL = f"""
SELECT * FROM ({_STATUS_TOTALS}) WHERE total_sales > 10000
ORDER BY total_sales DESC NULLS FIRST, delivery_status LIMIT 5
"""

STATUSES_OVER_REVENUE_SQL = f"SELECT * FROM ({_STATUS_TOTALS}) WHERE total_sales > 100000"

AVERAGE_ORDER_VALUE_SQL = f"""
SELECT {duck.ratio2('sum(t)', 'count(t)')} AS average_order_value FROM ({_ORDER_TOTALS})
"""

MAX_ORDER_VALUE_SQL = f"SELECT max(t) AS max_order_value FROM ({_ORDER_TOTALS})"

MIN_ORDER_VALUE_SQL = f"SELECT min(t) AS min_order_value FROM ({_ORDER_TOTALS})"

ORDERS_ABOVE_AVERAGE_SQL = f"""
WITH o AS ({_ORDER_TOTALS})
SELECT order_id, t AS total_orders FROM o
WHERE t * (SELECT count(t) FROM o) > (SELECT sum(t) FROM o)
ORDER BY t DESC NULLS FIRST, order_id LIMIT 50
"""

AVG_ORDER_VALUE_BY_STATUS_SQL = f"""
SELECT delivery_status, {duck.ratio2('sum(t)', 'count(t)')} AS avg_order_value
FROM (SELECT order_id, delivery_status, sum(sales) AS t FROM fact_order_item GROUP BY ALL)
GROUP BY delivery_status
"""

_PRODUCT_QUANTITIES = (
    "SELECT product_key, CAST(sum(order_item_quantity) AS BIGINT) AS q FROM fact_order_item GROUP BY product_key"
)

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
SELECT product_key, q AS average_quantity FROM ({_PRODUCT_QUANTITIES})
ORDER BY q DESC NULLS FIRST, product_key LIMIT 30
"""

AVG_PRODUCT_QUANTITY_SQL = f"""
SELECT {duck.ratio2('sum(q)', 'count(q)', num_scale=0)} AS average_quantity FROM ({_PRODUCT_QUANTITIES})
"""
