"""Scores that compare every product or customer with all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import MONEY
from orderlens.operators.aggregates import latest_versions
from orderlens.operators.catalog import compute_once
from orderlens.operators.totals import total_beyond
from orderlens.sources.star import Star


def product_abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Every product's revenue from current item versions, and its class by the revenue of all that sell better.

    ``A`` products have less than ``a_percent`` of all revenue above them, ``B`` less than ``b_percent``, and the rest,
    dead stock included, is ``C``.  Products with equal revenue share a class.
    """
    sold = latest_versions(star.fact.select("order_item_id", "loaded_at", "product_key", "sales")).groupBy("product_key").agg(
        F.sum("sales").alias("revenue"))
    products = compute_once(star.product.select("product_key", "product_name", "category_key").join(sold, "product_key", "left")
                            .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast(MONEY)))
    above = total_beyond(products, "revenue", F.col("revenue"), "revenue_above")
    total = products.agg(F.sum("revenue")).scalar()
    share = F.col("revenue_above") * 100
    return products.join(above, "revenue").select(
        "product_key", "product_name", "category_key", "revenue", F.col("revenue_above").cast(MONEY).alias("revenue_above"),
        F.when(share < total * a_percent, "A").when(share < total * b_percent, "B").otherwise("C").alias("abc_class"))


def customer_rfm_scores(star: Star, levels: int = 5) -> DataFrame:
    """Every buying customer's recency, number of orders and revenue, each with a score from 1 to ``levels`` (best).

    A score says which part of all customers is strictly worse, so customers with equal values share it.
    """
    items = latest_versions(star.fact.select("order_item_id", "loaded_at", "order_id", "customer_key", "order_date_key", "sales"))
    bought = star.joined("date", fact=items.where("customer_key IS NOT NULL")).groupBy("customer_key").agg(
        F.max("full_date").alias("last_day"), F.countDistinct("order_id").alias("order_count"),
        F.coalesce(F.sum("sales"), F.lit(0)).cast(MONEY).alias("revenue"))
    bought = compute_once(bought)
    customers = bought.withColumn("recency_days", F.datediff(bought.agg(F.max("last_day")).scalar(), "last_day"))
    count = bought.agg(F.count(F.lit(1))).scalar()

    def score(worse: str) -> Column:
        return (1 + F.floor(F.col(worse) * levels / count)).cast("int")

    scored = customers
    for value, longer_is_worse in (("recency_days", True), ("order_count", False), ("revenue", False)):
        scored = scored.join(total_beyond(customers, value, F.lit(1), f"worse_{value}", above=longer_is_worse), value)
    return scored.select(
        "customer_key", "recency_days", "order_count", "revenue", score("worse_recency_days").alias("recency_score"),
        score("worse_order_count").alias("frequency_score"), score("worse_revenue").alias("monetary_score"))


# DuckDB statements of the same results, used by the tests.

_LATEST = """
SELECT * FROM fact_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH r AS (SELECT p.product_key, p.product_name, p.category_key, CAST(coalesce(sum(f.sales), 0) AS DECIMAL(28,2)) AS revenue
           FROM dim_product p LEFT JOIN ({_LATEST}) f ON f.product_key = p.product_key GROUP BY ALL),
s AS (SELECT *, CAST(coalesce((SELECT sum(revenue) FROM r o WHERE o.revenue > r.revenue), 0) AS DECIMAL(28,2)) AS revenue_above,
             (SELECT sum(revenue) FROM r) AS total FROM r)
SELECT * EXCLUDE (total), CASE WHEN revenue_above * 100 < total * 80 THEN 'A' WHEN revenue_above * 100 < total * 95 THEN 'B'
                               ELSE 'C' END AS abc_class FROM s
"""

CUSTOMER_RFM_SCORES_SQL = f"""
WITH b AS (SELECT f.customer_key, max(d.full_date) AS last_day, count(DISTINCT f.order_id) AS order_count,
                  CAST(coalesce(sum(f.sales), 0) AS DECIMAL(28,2)) AS revenue
           FROM ({_LATEST}) f JOIN dim_date d ON f.order_date_key = d.date_key WHERE f.customer_key IS NOT NULL GROUP BY 1),
c AS (SELECT *, (SELECT max(last_day) FROM b) - last_day AS recency_days, (SELECT count(*) FROM b) AS n FROM b)
SELECT customer_key, CAST(recency_days AS INT) AS recency_days, order_count, revenue,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n AS monetary_score
FROM c
"""
