"""Product category and repeat-purchase reports.

* :func:`monthly_category_kpi` - revenue, units and distinct orders per product category, market and
  calendar month, with the change from the category's previous month with rows in that market.
* :func:`customer_repeat_rate` - for each first-purchase cohort month, how many customers bought
  again within 30, 90 and 365 days of their first purchase day.

The category report aggregates items to one row per category, market and month before its window,
and the repeat report reduces items to one row per customer and day before its joins, so no window
spans more than one category-market series and no join handles raw items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import money_sum, ratio2
from orderlens.operators.windows import difference, ordered, previous
from orderlens.sources.star import Star

#: Repeat windows in days after the first purchase day.
REPEAT_WINDOWS = (30, 90, 365)


def monthly_category_kpi(star: Star) -> DataFrame:
    """Per (category, market, month): revenue, units, distinct orders and change from the previous month."""
    joined = star.joined("location", "date", "product")
    months = joined.groupBy("category_key", "market", "year", "month").agg(
        money_sum("sales").alias("revenue"),
        F.sum("order_item_quantity").cast("bigint").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )
    w = ordered(["category_key", "market"], ["year", "month"])
    prev = previous("revenue", w)
    return months.select(
        "category_key", "market", "year", "month", "revenue", "units", "orders",
        prev.alias("previous_revenue"),
        difference(F.col("revenue"), prev).alias("revenue_change"),
    )


def customer_repeat_rate(star: Star, windows: tuple[int, ...] = REPEAT_WINDOWS) -> DataFrame:
    """Per first-purchase cohort month: cohort size and customers buying again within each window.

    A repeat is a purchase on a later calendar day than the first purchase day; NULL customers are
    left out.  ``repeat_rate_<d>d`` is the share of the cohort, exact and rounded to cents.
    """
    days = star.joined("date", fact=star.fact.where(F.col("customer_key").isNotNull())
                       .select("customer_key", "order_date_key").distinct())
    days = days.select("customer_key", "full_date")
    first = days.groupBy("customer_key").agg(F.min("full_date").alias("first_date"))
    later = days.join(first, "customer_key").where(F.col("full_date") > F.col("first_date"))
    second = later.groupBy("customer_key").agg(F.min("full_date").alias("second_date"))
    customers = first.join(second, "customer_key", "left")
    gap = F.datediff("second_date", "first_date")
    aggs = [F.count(F.lit(1)).alias("cohort_size")]
    for d in windows:
        aggs.append(F.count_if(gap <= d).alias(f"repeat_{d}d"))
    out = customers.groupBy(F.trunc("first_date", "month").alias("cohort_month")).agg(*aggs)
    rates = [ratio2(F.col(f"repeat_{d}d"), F.col("cohort_size")).alias(f"repeat_rate_{d}d") for d in windows]
    return out.select("cohort_month", "cohort_size", *[f"repeat_{d}d" for d in windows], *rates)


# DuckDB statements of the same results, used by the tests.

MONTHLY_CATEGORY_KPI_SQL = """
WITH m AS (
  SELECT p.category_key, l.market, d.year, d.month, CAST(sum(f.sales) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(f.order_item_quantity) AS BIGINT) AS units, count(DISTINCT f.order_id) AS orders
  FROM fact_order_item f
  JOIN dim_order_location l ON f.order_location_key = l.order_location_key
  JOIN dim_date d ON f.order_date_key = d.date_key
  JOIN dim_product p ON f.product_key = p.product_key
  GROUP BY ALL)
SELECT *, CAST(revenue - previous_revenue AS DECIMAL(29,2)) AS revenue_change FROM (
  SELECT *, lag(revenue) OVER (PARTITION BY category_key, market ORDER BY year, month) AS previous_revenue FROM m)
"""

CUSTOMER_REPEAT_RATE_SQL = f"""
WITH days AS (
  SELECT DISTINCT f.customer_key, d.full_date
  FROM fact_order_item f JOIN dim_date d ON f.order_date_key = d.date_key WHERE f.customer_key IS NOT NULL),
c AS (
  SELECT customer_key, min(full_date) AS first_date FROM days GROUP BY customer_key),
s AS (
  SELECT c.customer_key, c.first_date, min(days.full_date) FILTER (WHERE days.full_date > c.first_date) AS second_date
  FROM c JOIN days USING (customer_key) GROUP BY c.customer_key, c.first_date),
g AS (
  SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month, count(*) AS cohort_size,
         count(*) FILTER (WHERE second_date - first_date <= 30) AS repeat_30d,
         count(*) FILTER (WHERE second_date - first_date <= 90) AS repeat_90d,
         count(*) FILTER (WHERE second_date - first_date <= 365) AS repeat_365d
  FROM s GROUP BY 1)
SELECT cohort_month, cohort_size, repeat_30d, repeat_90d, repeat_365d,
       {duck.ratio2('repeat_30d', 'cohort_size', num_scale=0)} AS repeat_rate_30d,
       {duck.ratio2('repeat_90d', 'cohort_size', num_scale=0)} AS repeat_rate_90d,
       {duck.ratio2('repeat_365d', 'cohort_size', num_scale=0)} AS repeat_rate_365d
FROM g
"""
