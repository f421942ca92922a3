"""Small queries that each show one relational building block on the star schema.

They document how each SQL construct the reports are built from is written with DataFrames - scans,
views, snapshots, projections, predicates, subqueries, joins, aggregates, sorts and scalar
functions - and each has a DuckDB statement of the same result.  Analyses elsewhere cover windows,
top-k, formatting and date truncation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import amount, money_sum, ratio2, round2
from orderlens.functions.text import late_any_case, late_exact
from orderlens.operators.catalog import publish_query, snapshot
from orderlens.operators.topk import top_k
from orderlens.sources.star import Star

MARKET_REVENUE_VIEW = "market_revenue"


def scan_table(star: Star) -> DataFrame:
    """Every column of every row of a dimension table."""
    return star.location


def create_view(spark: SparkSession, folder: str) -> DataFrame:
    """Name a query over the folder's tables as a view (replacing an earlier one) and read it."""
    return publish_query(spark, MARKET_REVENUE_VIEW, """
        SELECT market, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue
        FROM fact_order_item JOIN dim_order_location USING (order_location_key) GROUP BY market
        """, folder, ["fact_order_item", "dim_order_location"])


def scan_view(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of a named view."""
    create_view(spark, folder)
    return spark.table(MARKET_REVENUE_VIEW)


def drop_view_and_redefine(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the view if present, define it again, and read the new definition."""
    spark.sql(f"DROP VIEW IF EXISTS {MARKET_REVENUE_VIEW}")
    return create_view(spark, folder)


def temp_table_as(star: Star) -> DataFrame:
    """Store a query's result once (distinct orders per shipment key) and read it back."""
    per_mode = star.fact.groupBy("shipment_key").agg(F.countDistinct("order_id").alias("orders"))
    return snapshot(per_mode, "orders_per_shipment_key")


def project_alias(star: Star) -> DataFrame:
    """Pick and rename columns, one of them to a name with a space."""
    return star.fact.select(F.col("order_item_id").alias("item"), F.col("sales").alias("item sales"))


def filter_compare(star: Star) -> DataFrame:
    """Rows passing comparisons: sales >= 1000, quantity <= 2, shipping days = 0."""
    f = star.fact
    cond = (F.col("sales") >= amount(1000)) & (F.col("order_item_quantity") <= 2) & (
        F.col("days_for_shipping_real") == 0
    )
    return f.where(cond).select("order_item_id", "sales", "order_item_quantity", "days_for_shipping_real")


def filter_and_or(star: Star) -> DataFrame:
    """Rows passing (sales > 500 AND days < 2) OR status = 'Shipping canceled'."""
    cond = ((F.col("sales") > amount(500)) & (F.col("days_for_shipping_real") < 2)) | (
        F.col("delivery_status") == "Shipping canceled"
    )
    return star.fact.where(cond).select("order_item_id", "sales", "days_for_shipping_real", "delivery_status")


def filter_ilike(star: Star) -> DataFrame:
    """Rows whose status reads 'late delivery' in any letter case."""
    return star.fact.where(late_any_case()).select("order_item_id", "delivery_status")


def filter_between(star: Star) -> DataFrame:
    """Rows with sales between 2000 and 5000, both ends included."""
    return star.fact.where(F.col("sales").between(amount(2000), amount(5000))).select("order_item_id", "sales")


def filter_is_null(star: Star) -> DataFrame:
    """Rows without a customer (guest orders)."""
    return star.fact.where(F.col("customer_key").isNull()).select("order_item_id", "order_id", "sales")


def filter_is_true(star: Star) -> DataFrame:
    """Per status, rows that pass and fail the tests IS TRUE and = true; a NULL flag fails only the first."""
    return star.fact.groupBy("delivery_status").agg(
        F.count_if(F.col("late_delivery_risk").eqNullSafe(True)).alias("flag_is_true"),
        F.count_if(F.col("late_delivery_risk") == F.lit(True)).alias("flag_equals_true"),
        F.count_if(~F.col("late_delivery_risk").eqNullSafe(True)).alias("flag_is_not_true"),
        F.count_if(F.col("late_delivery_risk") != F.lit(True)).alias("flag_differs_from_true"),
    )


def case_when(star: Star) -> DataFrame:
    """Label rows by real shipping days; the first true branch wins, no match gives NULL."""
    days = F.col("days_for_shipping_real")
    label = F.when(days <= 1, "fast").when(days <= 3, "normal").when(days <= 6, "slow")
    return star.fact.select("order_item_id", "days_for_shipping_real", label.alias("speed"))


def select_distinct(star: Star) -> DataFrame:
    """Distinct (order, customer) pairs."""
    return star.fact.select("order_id", "customer_key").distinct()


def derived_table(star: Star) -> DataFrame:
    """Use a query as a table: orders with more than 4 items."""
    per_order = star.fact.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    return per_order.where(F.col("items") > 4)


def cte_chain(star: Star) -> DataFrame:
    """Named steps reading earlier ones: order totals, then their band, then orders per band."""
    totals = star.fact.groupBy("order_id").agg(F.sum("sales").alias("total"))
    banded = totals.select(
        "order_id",
        F.when(F.col("total") >= amount(2000), "large").when(F.col("total") >= amount(500), "mid")
        .otherwise("small").alias("band"),
    )
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("orders"))


def scalar_subquery(star: Star) -> DataFrame:
    """Rows whose sales exceed the mean item sales (an uncorrelated scalar subquery, tested exactly)."""
    f = star.fact
    stats = f.agg(F.struct(F.sum("sales").alias("s"), F.count("sales").alias("n"))).scalar()
    return f.where(F.col("sales") * stats.getField("n") > stats.getField("s")).select("order_item_id", "sales")


def join_inner(star: Star) -> DataFrame:
    """Fact rows with their product name; rows whose product key is missing or NULL drop."""
    return star.joined("product").select("order_item_id", "product_key", "product_name")


def join_star(star: Star) -> DataFrame:
    """Fact rows with market, calendar month and shipping mode from three dimensions."""
    return star.joined("location", "date", "shipment").select(
        "order_item_id", "market", "year", "month", "shipping_mode"
    )


def agg_count_distinct(star: Star) -> DataFrame:
    """Distinct orders and customers per market."""
    return star.joined("location").groupBy("market").agg(
        F.countDistinct("order_id").alias("orders"), F.countDistinct("customer_key").alias("customers")
    )


def agg_avg(star: Star) -> DataFrame:
    """Exact mean item sales and mean quantity per shipping mode, rounded to cents."""
    return star.joined("shipment").groupBy("shipping_mode").agg(
        ratio2(F.sum("sales"), F.count("sales")).alias("avg_sales"),
        ratio2(F.sum("order_item_quantity"), F.count("order_item_quantity")).alias("avg_quantity"),
    )


def agg_min_max(star: Star) -> DataFrame:
    """Extremes of a date, a number and a text per market."""
    return star.joined("location", "date").groupBy("market").agg(
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
        F.min("sales").alias("min_sales"),
        F.max("sales").alias("max_sales"),
        F.min("delivery_status").alias("first_status"),
        F.max("delivery_status").alias("last_status"),
    )


def agg_conditional_sum(star: Star) -> DataFrame:
    """Per shipping mode, items with status exactly 'Late delivery', counted through an indicator."""
    indicator = F.when(late_exact(), 1).otherwise(0)
    return star.joined("shipment").groupBy("shipping_mode").agg(F.sum(indicator).cast("bigint").alias("late_items"))


def sort_multi(star: Star) -> DataFrame:
    """Revenue per (status, flag), sorted by revenue descending (NULL first), then status and flag."""
    per = star.fact.groupBy("delivery_status", "late_delivery_risk").agg(money_sum("sales").alias("revenue"))
    return per.orderBy(
        F.col("revenue").desc_nulls_first(),
        F.col("delivery_status").asc_nulls_last(),
        F.col("late_delivery_risk").asc_nulls_last(),
    )


def limit_rows(star: Star, n: int = 20) -> DataFrame:
    """The first ``n`` rows in item id and load time order."""
    return top_k(star.fact.select("order_item_id", "loaded_at", "sales"), n,
                 [F.col("order_item_id"), F.col("loaded_at")])


def fn_arithmetic(star: Star) -> DataFrame:
    """Per item: cost (sales - benefit), sales doubled, and unit price (exact, cents)."""
    f = star.fact
    return f.select(
        "order_item_id",
        (F.col("sales") - F.col("benefit_per_order")).alias("cost"),
        (F.col("sales") * 2).alias("double_sales"),
        ratio2(F.col("sales"), F.col("order_item_quantity")).alias("unit_price"),
    )


def fn_round(star: Star, rate: str = "0.075") -> DataFrame:
    """Per item: a 7.5% charge on sales, rounded to cents with halves away from zero."""
    return star.fact.select("order_item_id", round2(F.col("sales") * F.lit(Decimal(rate))).alias("charge"))


def fn_cast_numeric(star: Star) -> DataFrame:
    """Per shipping mode: real over scheduled shipping days, an exact decimal ratio, not integer division."""
    per = star.joined("shipment").groupBy("shipping_mode").agg(
        F.sum("days_for_shipping_real").alias("real_days"),
        F.sum("days_for_shipment_scheduled").alias("scheduled_days"),
    )
    return per.select("shipping_mode", ratio2(F.col("real_days"), F.col("scheduled_days")).alias("delay_ratio"))


def fn_coalesce(star: Star) -> DataFrame:
    """Per item: status with 'Unknown' for NULL, and sales with 0 for NULL."""
    return star.fact.select(
        "order_item_id",
        F.coalesce(F.col("delivery_status"), F.lit("Unknown")).alias("status"),
        F.coalesce(F.col("sales"), F.lit(0).cast("decimal(18,2)")).alias("sales"),
    )


def fn_nullif(star: Star) -> DataFrame:
    """Per order: revenue per unit, NULL when the order has no units (a zero divisor becomes NULL)."""
    per = star.fact.groupBy("order_id").agg(
        F.sum("sales").alias("revenue"), F.sum("order_item_quantity").alias("units")
    )
    return per.select("order_id", ratio2(F.col("revenue"), F.nullif(F.col("units"), F.lit(0))).alias("revenue_per_unit"))


# DuckDB statements of the same results, used by the tests.

SCAN_TABLE_SQL = "SELECT * FROM dim_order_location"

_MARKET_REVENUE = """
SELECT l.market, CAST(sum(f.sales) AS DECIMAL(28,2)) AS revenue
FROM fact_order_item f JOIN dim_order_location l ON f.order_location_key = l.order_location_key GROUP BY l.market
"""

CREATE_VIEW_SQL = _MARKET_REVENUE
SCAN_VIEW_SQL = _MARKET_REVENUE
DROP_VIEW_SQL = _MARKET_REVENUE

TEMP_TABLE_AS_SQL = """
SELECT shipment_key, count(DISTINCT order_id) AS orders FROM fact_order_item GROUP BY shipment_key
"""

PROJECT_ALIAS_SQL = 'SELECT order_item_id AS item, sales AS "item sales" FROM fact_order_item'

FILTER_COMPARE_SQL = """
SELECT order_item_id, sales, order_item_quantity, days_for_shipping_real FROM fact_order_item
WHERE sales >= 1000 AND order_item_quantity <= 2 AND days_for_shipping_real = 0
"""

FILTER_AND_OR_SQL = """
SELECT order_item_id, sales, days_for_shipping_real, delivery_status FROM fact_order_item
WHERE (sales > 500 AND days_for_shipping_real < 2) OR delivery_status = 'Shipping canceled'
"""

FILTER_ILIKE_SQL = """
SELECT order_item_id, delivery_status FROM fact_order_item WHERE delivery_status ILIKE 'late delivery'
"""

FILTER_BETWEEN_SQL = "SELECT order_item_id, sales FROM fact_order_item WHERE sales BETWEEN 2000 AND 5000"

FILTER_IS_NULL_SQL = "SELECT order_item_id, order_id, sales FROM fact_order_item WHERE customer_key IS NULL"

FILTER_IS_TRUE_SQL = """
SELECT delivery_status, count(*) FILTER (WHERE late_delivery_risk IS TRUE) AS flag_is_true,
       count(*) FILTER (WHERE late_delivery_risk = true) AS flag_equals_true,
       count(*) FILTER (WHERE late_delivery_risk IS NOT TRUE) AS flag_is_not_true,
       count(*) FILTER (WHERE late_delivery_risk <> true) AS flag_differs_from_true
FROM fact_order_item GROUP BY delivery_status
"""

CASE_WHEN_SQL = """
SELECT order_item_id, days_for_shipping_real,
       CASE WHEN days_for_shipping_real <= 1 THEN 'fast' WHEN days_for_shipping_real <= 3 THEN 'normal'
            WHEN days_for_shipping_real <= 6 THEN 'slow' END AS speed
FROM fact_order_item
"""

SELECT_DISTINCT_SQL = "SELECT DISTINCT order_id, customer_key FROM fact_order_item"

DERIVED_TABLE_SQL = """
SELECT * FROM (SELECT order_id, count(*) AS items FROM fact_order_item GROUP BY order_id) AS o WHERE items > 4
"""

CTE_CHAIN_SQL = """
WITH totals AS (SELECT order_id, sum(sales) AS total FROM fact_order_item GROUP BY order_id),
banded AS (SELECT order_id, CASE WHEN total >= 2000 THEN 'large' WHEN total >= 500 THEN 'mid' ELSE 'small' END
           AS band FROM totals)
SELECT band, count(*) AS orders FROM banded GROUP BY band
"""

SCALAR_SUBQUERY_SQL = """
SELECT order_item_id, sales FROM fact_order_item
WHERE sales * (SELECT count(sales) FROM fact_order_item) > (SELECT sum(sales) FROM fact_order_item)
"""

JOIN_INNER_SQL = """
SELECT f.order_item_id, f.product_key, p.product_name
FROM fact_order_item f JOIN dim_product p ON f.product_key = p.product_key
"""

JOIN_STAR_SQL = """
SELECT f.order_item_id, l.market, d.year, d.month, s.shipping_mode
FROM fact_order_item f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
JOIN dim_shipment s ON f.shipment_key = s.shipment_key
"""

AGG_COUNT_DISTINCT_SQL = """
SELECT l.market, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_key) AS customers
FROM fact_order_item f JOIN dim_order_location l ON f.order_location_key = l.order_location_key GROUP BY l.market
"""

AGG_AVG_SQL = f"""
SELECT s.shipping_mode, {duck.ratio2('sum(f.sales)', 'count(f.sales)')} AS avg_sales,
       {duck.ratio2('sum(f.order_item_quantity)', 'count(f.order_item_quantity)', num_scale=0)} AS avg_quantity
FROM fact_order_item f JOIN dim_shipment s ON f.shipment_key = s.shipment_key GROUP BY s.shipping_mode
"""

AGG_MIN_MAX_SQL = """
SELECT l.market, min(d.full_date) AS first_date, max(d.full_date) AS last_date,
       min(f.sales) AS min_sales, max(f.sales) AS max_sales,
       min(f.delivery_status COLLATE "binary") AS first_status, max(f.delivery_status COLLATE "binary") AS last_status
FROM fact_order_item f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY l.market
"""

AGG_CONDITIONAL_SUM_SQL = """
SELECT s.shipping_mode,
       CAST(sum(CASE WHEN f.delivery_status = 'Late delivery' THEN 1 ELSE 0 END) AS BIGINT) AS late_items
FROM fact_order_item f JOIN dim_shipment s ON f.shipment_key = s.shipment_key GROUP BY s.shipping_mode
"""

SORT_MULTI_SQL = """
SELECT delivery_status, late_delivery_risk, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue
FROM fact_order_item GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, delivery_status ASC NULLS LAST, late_delivery_risk ASC NULLS LAST
"""

LIMIT_ROWS_SQL = """
SELECT order_item_id, loaded_at, sales FROM fact_order_item ORDER BY order_item_id, loaded_at LIMIT 20
"""

FN_ARITHMETIC_SQL = f"""
SELECT order_item_id, sales - benefit_per_order AS cost, sales * 2 AS double_sales,
       {duck.ratio2('sales', 'order_item_quantity')} AS unit_price
FROM fact_order_item
"""

FN_ROUND_SQL = "SELECT order_item_id, CAST(round(sales * 0.075, 2) AS DECIMAL(28,2)) AS charge FROM fact_order_item"

FN_CAST_NUMERIC_SQL = f"""
SELECT shipping_mode, {duck.ratio2('r', 's', num_scale=0)} AS delay_ratio FROM (
  SELECT s.shipping_mode, sum(f.days_for_shipping_real) AS r, sum(s.days_for_shipment_scheduled) AS s
  FROM fact_order_item f JOIN dim_shipment s ON f.shipment_key = s.shipment_key GROUP BY s.shipping_mode)
"""

FN_COALESCE_SQL = """
SELECT order_item_id, coalesce(delivery_status, 'Unknown') AS status, coalesce(sales, 0) AS sales
FROM fact_order_item
"""

FN_NULLIF_SQL = f"""
SELECT order_id, {duck.ratio2('sum(sales)', 'nullif(sum(order_item_quantity), 0)')} AS revenue_per_unit
FROM fact_order_item GROUP BY order_id
"""
