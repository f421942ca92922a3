"""Customer lifecycle: lifetime figures, first-purchase cohorts and cohort retention.

Fact rows are first reduced to one row per customer and day (or customer and month), so the later
aggregations and joins handle customers and their active periods rather than items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import money_sum, ratio2
from orderlens.sources.star import Star


def customer_lifetime_kpi(star: Star) -> DataFrame:
    """Per (customer, order): first and last date, revenue, distinct orders (1) and revenue per order."""
    joined = star.joined("date")
    out = joined.groupBy("customer_key", "order_id").agg(
        F.min("full_date").alias("first_purchase_date"),
        F.max("full_date").alias("latest_purchase_date"),
        money_sum("sales").alias("lifetime_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
    )
    return out.withColumn("avg_order_value", ratio2(F.col("lifetime_revenue"), F.col("total_orders")))


def customer_lifetime_summary(star: Star) -> DataFrame:
    """Per customer: first and last purchase, revenue, distinct orders and revenue per order."""
    joined = star.joined("date")
    out = joined.groupBy("customer_key").agg(
        F.min("full_date").alias("first_purchase_date"),
        F.max("full_date").alias("latest_purchase_date"),
        money_sum("sales").alias("lifetime_revenue"),
        F.countDistinct("order_id").alias("total_orders"),
    )
    return out.withColumn("avg_order_value", ratio2(F.col("lifetime_revenue"), F.col("total_orders")))


def customer_cohort_month(star: Star) -> DataFrame:
    """First day of the month of each customer's first purchase (NULL customer is one row)."""
    first = star.joined("date").groupBy("customer_key").agg(F.min("full_date").alias("first_date"))
    return first.select("customer_key", F.trunc("first_date", "month").alias("first_purchase_month"))


def customer_cohort_retention(star: Star) -> DataFrame:
    """Per first-purchase cohort month and months since it: customers active then, and cohort size."""
    # The date dimension is attached in the map stage; items then reduce to distinct customer-months.
    buyers = star.fact.where(F.col("customer_key").isNotNull())
    active = (
        star.joined("date", fact=buyers)
        .select("customer_key", F.trunc("full_date", "month").alias("active_month"))
        .distinct()
    )
    cohorts = active.groupBy("customer_key").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = (
        (F.year("active_month") - F.year("cohort_month")) * 12 + F.month("active_month") - F.month("cohort_month")
    ).cast("int")
    counts = active.join(cohorts, "customer_key").groupBy("cohort_month", since.alias("months_since_first")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "active_customers", "cohort_size"
    )


# DuckDB statements of the same results, used by the tests.

_RATIO = duck.ratio2("lifetime_revenue", "total_orders")

CUSTOMER_LIFETIME_KPI_SQL = f"""
SELECT customer_key, order_id, first_purchase_date, latest_purchase_date, lifetime_revenue, total_orders,
       {_RATIO} AS avg_order_value
FROM (SELECT f.customer_key, f.order_id, min(d.full_date) AS first_purchase_date,
             max(d.full_date) AS latest_purchase_date, CAST(sum(f.sales) AS DECIMAL(28,2)) AS lifetime_revenue,
             count(DISTINCT f.order_id) AS total_orders
      FROM fact_order_item f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY ALL)
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = f"""
SELECT customer_key, first_purchase_date, latest_purchase_date, lifetime_revenue, total_orders,
       {_RATIO} AS avg_order_value
FROM (SELECT f.customer_key, min(d.full_date) AS first_purchase_date,
             max(d.full_date) AS latest_purchase_date, CAST(sum(f.sales) AS DECIMAL(28,2)) AS lifetime_revenue,
             count(DISTINCT f.order_id) AS total_orders
      FROM fact_order_item f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY ALL)
"""

CUSTOMER_COHORT_MONTH_SQL = """
SELECT f.customer_key, CAST(date_trunc('month', min(d.full_date)) AS DATE) AS first_purchase_month
FROM fact_order_item f JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY f.customer_key
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT f.customer_key, CAST(date_trunc('month', d.full_date) AS DATE) AS m
  FROM fact_order_item f JOIN dim_date d ON f.order_date_key = d.date_key WHERE f.customer_key IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY customer_key),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, a.m) AS INTEGER) AS months_since_first,
       count(*) AS active_customers, s.cohort_size
FROM a JOIN c USING (customer_key) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, months_since_first, s.cohort_size
"""
