"""The monthly market mart and the revenue snapshots: what they hold, and reports read from them.

:mod:`orderlens.plans.published` stores them and publishes them under fixed names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import amount, money_sum, ratio2, round2
from orderlens.operators.topk import top_k
from orderlens.sources.star import Star


def monthly_market_revenue_frame(star: Star) -> DataFrame:
    """Revenue and distinct orders per (year, month, market) over rows matching both dimensions."""
    joined = star.joined("location", "date")
    return joined.groupBy("year", "month", "month_name", "market").agg(
        money_sum("sales").alias("tot_revenue"),
        F.countDistinct("order_id").alias("tot_orders"),
    )


def customer_revenue_frame(fact: DataFrame) -> DataFrame:
    """Revenue and distinct orders per customer key (NULL key is one row), from the fact alone."""
    return fact.groupBy("customer_key").agg(
        money_sum("sales").alias("customer_revenues"),
        F.countDistinct("order_id").alias("total_orders"),
    )


def top_customers(snapshot_rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` snapshot rows with the largest revenue; NULL revenue counts as largest."""
    order = [F.col("customer_revenues").desc_nulls_first(), F.col("customer_key").asc_nulls_last()]
    return top_k(snapshot_rows, k, order)


def segment_revenue_frame(star: Star) -> DataFrame:
    """Buying customers and revenue per segment as stored (NULL segment is one row).

    The fact rows are first reduced to one row per customer, then joined to the customer dimension,
    so the join handles customers rather than items.
    """
    per_customer = star.fact.groupBy("customer_key").agg(F.sum("sales").alias("s"))
    joined = per_customer.join(star.customer.select("customer_key", "customer_segment"), "customer_key")
    return joined.groupBy(F.col("customer_segment").alias("segment")).agg(
        F.countDistinct("customer_key").alias("customer_count"),
        money_sum("s").alias("customer_sales"),
    )


def _tier(value, platinum, gold):
    return (
        F.when(value > amount(platinum), "platinum")
        .when(value.between(amount(gold), amount(platinum)), "gold")
        .otherwise("silver")
    )


def segment_tiers(segment_rows: DataFrame, platinum: float = 10000, gold: float = 5000) -> DataFrame:
    """Tier each segment by its total revenue: platinum above, gold between the bounds, else silver."""
    total = F.col("customer_sales")
    return segment_rows.select(
        "segment",
        "customer_count",
        round2(total).alias("avg_customer_revenue"),
        _tier(total, platinum, gold).alias("classification"),
    )


def segment_avg_customer_revenue(star: Star, platinum: float = 10000, gold: float = 5000) -> DataFrame:
    """Mean revenue per buying customer in each segment, tiered on the unrounded mean.

    ``mean > bound`` is tested as ``revenue > bound * customers``, which is exact.
    """
    seg = segment_revenue_frame(star)
    rev, n = F.col("customer_sales"), F.col("customer_count")
    tier = (
        F.when(rev > amount(platinum) * n, "platinum")
        .when((rev >= amount(gold) * n) & (rev <= amount(platinum) * n), "gold")
        .otherwise("silver")
    )
    return seg.select(
        "segment",
        "customer_count",
        rev.alias("segment_revenue"),
        ratio2(rev, n).alias("avg_customer_revenue"),
        tier.alias("classification"),
    )


# DuckDB statements of the same results, used by the tests.

MONTHLY_MARKET_REVENUE_SQL = """
SELECT d.year, d.month, d.month_name, l.market,
       CAST(sum(f.sales) AS DECIMAL(28,2)) AS tot_revenue,
       count(DISTINCT f.order_id) AS tot_orders
FROM fact_order_item f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month, d.month_name, l.market
"""

CUSTOMER_REVENUE_SNAPSHOT_SQL = """
SELECT customer_key, CAST(sum(sales) AS DECIMAL(28,2)) AS customer_revenues,
       count(DISTINCT order_id) AS total_orders
FROM fact_order_item GROUP BY customer_key
"""

TOP_CUSTOMERS_SQL = f"""
SELECT * FROM ({CUSTOMER_REVENUE_SNAPSHOT_SQL})
ORDER BY customer_revenues DESC NULLS FIRST, customer_key ASC NULLS LAST LIMIT 20
"""

SEGMENT_REVENUE_SNAPSHOT_SQL = """
SELECT c.customer_segment AS segment, count(DISTINCT f.customer_key) AS customer_count,
       CAST(sum(f.sales) AS DECIMAL(28,2)) AS customer_sales
FROM fact_order_item f JOIN dim_customer c ON f.customer_key = c.customer_key
GROUP BY c.customer_segment
"""

SEGMENT_TIERS_SQL = f"""
SELECT segment, customer_count, {duck.round2('customer_sales')} AS avg_customer_revenue,
       CASE WHEN customer_sales > 10000 THEN 'platinum'
            WHEN customer_sales BETWEEN 5000 AND 10000 THEN 'gold'
            ELSE 'silver' END AS classification
FROM ({SEGMENT_REVENUE_SNAPSHOT_SQL})
"""

SEGMENT_AVG_CUSTOMER_REVENUE_SQL = f"""
SELECT segment, customer_count, customer_sales AS segment_revenue,
       {duck.ratio2('customer_sales', 'customer_count')} AS avg_customer_revenue,
       CASE WHEN customer_sales > 10000 * customer_count THEN 'platinum'
            WHEN customer_sales >= 5000 * customer_count AND customer_sales <= 10000 * customer_count THEN 'gold'
            ELSE 'silver' END AS classification
FROM ({SEGMENT_REVENUE_SNAPSHOT_SQL})
"""
