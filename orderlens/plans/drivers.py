"""What lies behind changes: late deliveries behind lost customers, products and prices behind revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import MONEY, MONEY_DIFF, ratio2
from orderlens.functions.text import late_any_case
from orderlens.operators.aggregates import latest_versions
from orderlens.sources.star import Star


def repurchase_after_late_delivery(star: Star, within_days: int = 90) -> DataFrame:
    """How often customers order again within some days after a late order and after any other, per segment.

    An order counts by its first day and is late if any of its items is.  Orders of the last ``within_days`` days are too
    young to tell and only count as repeats of earlier ones.
    """
    items = latest_versions(star.fact.select(
        "order_item_id", "loaded_at", "order_id", "customer_key", "order_date_key", "delivery_status"))
    orders = star.joined("customer", "date", fact=items).groupBy("customer_key", "customer_segment", "order_id").agg(
        F.min("full_date").alias("day"), F.max("full_date").alias("last_day"), F.coalesce(F.bool_or(late_any_case()), F.lit(False)).alias("late"))
    days = orders.groupBy("customer_key", "customer_segment", "day").agg(
        F.count_if("late").alias("late_orders"), F.count_if(~F.col("late")).alias("other_orders"), F.max("last_day").alias("last_day"))
    next_day = F.lead("day").over(Window.partitionBy("customer_key").orderBy("day"))
    days = days.withColumn("again", F.coalesce(F.datediff(next_day, "day") <= within_days, F.lit(False)))
    old_enough = F.datediff(days.agg(F.max("last_day")).scalar(), "day") >= within_days
    kinds = F.explode(F.array(F.struct(F.lit(True).alias("late"), F.col("late_orders").alias("n")),
                              F.struct(F.lit(False).alias("late"), F.col("other_orders").alias("n"))))
    counted = days.where(old_enough).select("customer_segment", "again", kinds.alias("kind")).select("customer_segment", "again", "kind.*")
    number, repeated = F.sum("n"), F.sum(F.when(F.col("again"), F.col("n")).otherwise(0))
    return counted.where("n > 0").groupBy("customer_segment", "late").agg(
        number.alias("orders"), repeated.alias("repeated_orders"), ratio2(repeated * 100, number).alias("repeat_percent"))


def revenue_change_drivers(star: Star) -> DataFrame:
    """Each market's revenue change from the year before, by new and dropped products, units sold and prices.

    For a product sold in both years, the change in units at the old mean price is the volume effect (rounded to cents)
    and the rest of its change the price effect, so the four parts add up exactly.
    """
    items = latest_versions(star.fact.select(
        "order_item_id", "loaded_at", "product_key", "order_location_key", "order_date_key", "sales", "order_item_quantity"))
    sold = star.joined("location", "date", fact=items).groupBy("market", "year", "product_key").agg(
        F.coalesce(F.sum("sales"), F.lit(0)).cast("decimal(20,2)").alias("revenue"),
        F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("units"))
    before = sold.select("market", (F.col("year") + 1).alias("year"), "product_key", F.col("revenue").alias("old_revenue"), F.col("units").alias("old_units"))
    both = sold.join(before, ["market", "year", "product_key"], "full_outer")
    is_new, is_dropped = F.col("old_revenue").isNull(), F.col("revenue").isNull()
    volume = F.coalesce(ratio2((F.col("units") - F.col("old_units")) * F.col("old_revenue"), "old_units"), F.lit(0))
    parts = both.withColumns({
        "new_products": F.when(is_new, F.col("revenue")), "dropped_products": F.when(is_dropped, -F.col("old_revenue")),
        "volume_effect": F.when(~is_new & ~is_dropped, volume)})
    parts = parts.withColumn("price_effect", F.col("revenue") - F.col("old_revenue") - F.col("volume_effect"))

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name), F.lit(0)).cast(MONEY_DIFF)

    years = parts.groupBy("market", "year").agg(
        F.sum("revenue").cast(MONEY).alias("revenue"), F.sum("old_revenue").cast(MONEY).alias("previous_revenue"),
        *(total(name).alias(name) for name in ("new_products", "dropped_products", "volume_effect", "price_effect")))
    change = (F.col("revenue") - F.col("previous_revenue")).cast(MONEY_DIFF)
    return years.where(change.isNotNull()).select(
        "market", "year", "revenue", "previous_revenue", change.alias("revenue_change"), "new_products", "dropped_products",
        "volume_effect", "price_effect")


# DuckDB statements of the same results, used by the tests.

_LATEST = """
SELECT * FROM fact_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1
"""

REPURCHASE_AFTER_LATE_DELIVERY_SQL = f"""
WITH j AS (SELECT f.order_id, f.customer_key, c.customer_segment, d.full_date, f.delivery_status FROM ({_LATEST}) f
           JOIN dim_customer c ON f.customer_key = c.customer_key JOIN dim_date d ON f.order_date_key = d.date_key),
o AS (SELECT order_id, customer_key, customer_segment, min(full_date) AS day,
             coalesce(bool_or(lower(delivery_status) = 'late delivery'), false) AS late FROM j GROUP BY ALL),
r AS (SELECT *, EXISTS (SELECT 1 FROM o n WHERE n.customer_key = o.customer_key AND n.day - o.day BETWEEN 1 AND 90) AS again FROM o
      WHERE (SELECT max(full_date) FROM j) - day >= 90),
s AS (SELECT customer_segment, late, count(*) AS orders, count(*) FILTER (again) AS repeated_orders FROM r GROUP BY ALL)
SELECT *, {duck.ratio2('100 * repeated_orders', 'orders', num_scale=0)} AS repeat_percent FROM s
"""

REVENUE_CHANGE_DRIVERS_SQL = f"""
WITH p AS (SELECT l.market, d.year, f.product_key, CAST(coalesce(sum(f.sales), 0) AS DECIMAL(18,2)) AS r,
                  CAST(coalesce(sum(f.order_item_quantity), 0) AS BIGINT) AS u
           FROM ({_LATEST}) f JOIN dim_order_location l ON f.order_location_key = l.order_location_key
           JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY ALL),
y AS (SELECT DISTINCT market, year FROM p a WHERE EXISTS (SELECT 1 FROM p b WHERE b.market = a.market AND b.year = a.year - 1)),
k AS (SELECT DISTINCT y.market, y.year, p.product_key FROM y JOIN p ON p.market = y.market AND p.year IN (y.year, y.year - 1)),
b AS (SELECT k.*, n.r, n.u, o.r AS old_r, o.u AS old_u, {duck.ratio2('(n.u - o.u) * o.r', 'o.u')} AS v FROM k
      LEFT JOIN p n ON n.market = k.market AND n.year = k.year AND n.product_key = k.product_key
      LEFT JOIN p o ON o.market = k.market AND o.year = k.year - 1 AND o.product_key = k.product_key)
SELECT market, year, sum(r) AS revenue, sum(old_r) AS previous_revenue, sum(r) - sum(old_r) AS revenue_change,
       coalesce(sum(r) FILTER (old_r IS NULL), 0) AS new_products, -coalesce(sum(old_r) FILTER (r IS NULL), 0) AS dropped_products,
       coalesce(sum(coalesce(v, 0)) FILTER (r IS NOT NULL AND old_r IS NOT NULL), 0) AS volume_effect,
       coalesce(sum(r - old_r - coalesce(v, 0)) FILTER (r IS NOT NULL AND old_r IS NOT NULL), 0) AS price_effect
FROM b GROUP BY market, year
"""
