"""One profit report with subtotals over places and over time.

Revenue and profit add up from countries to markets and from months to years; distinct orders don't, since an order
can have items in several groups.  So each order counts as one in the first of its groups at every level and as
nothing in its others there.  These ones do add up, and all levels come from one table of countries and months.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import MONEY, ratio2
from orderlens.operators.aggregates import latest_versions
from orderlens.sources.star import Star

PLACES = {"country": ["market", "order_country"], "market": ["market"], "all": []}
TIMES = {"month": ["year", "month"], "year": ["year"], "all": []}
_KEYS = ["market", "order_country", "year", "month"]
_SUMS = ["sales", "sold", "benefit", "benefits"]


def profit_report(star: Star) -> DataFrame:
    """Revenue, profit, margin and distinct orders of current item versions for every place and time level."""
    items = latest_versions(star.fact.select(
        "order_item_id", "loaded_at", "order_id", "order_location_key", "order_date_key", "sales", "benefit_per_order"))
    per_group = star.joined("location", "date", fact=items).groupBy("order_id", *_KEYS).agg(
        F.sum("sales").alias("sales"), F.count("sales").alias("sold"),
        F.sum("benefit_per_order").alias("benefit"), F.count("benefit_per_order").alias("benefits"))
    orders = per_group.groupBy("order_id").agg(F.collect_list(F.struct(*_KEYS, *_SUMS)).alias("groups"))
    parts = orders.select("groups", F.posexplode("groups").alias("at", "own")).select("own.*", "own", F.slice("groups", F.lit(1), F.col("at")).alias("earlier"))

    levels = {f"orders_{place}_{time}": PLACES[place] + TIMES[time] for place, time in product(PLACES, TIMES)}

    def first_in(keys: list[str]) -> Column:
        def same(other: Column) -> Column:
            equal = F.lit(True)
            for key in keys:
                equal = equal & other[key].eqNullSafe(F.col("own")[key])
            return equal

        return (~F.exists("earlier", same)).cast("long")

    finest = parts.select(*_KEYS, *_SUMS, *(first_in(keys).alias(name) for name, keys in levels.items())).groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in (*_SUMS, *levels)))
    place = F.when(F.grouping("market") == 1, "all").when(F.grouping("order_country") == 1, "market").otherwise("country")
    time = F.when(F.grouping("year") == 1, "all").when(F.grouping("month") == 1, "year").otherwise("month")
    report = finest.groupingSets([[F.col(key) for key in keys] for keys in levels.values()], *_KEYS).agg(
        place.alias("place_level"), time.alias("time_level"), *(F.sum(name).alias(name) for name in (*_SUMS, *levels)))
    own_orders = F.coalesce(*(
        F.when((F.col("place_level") == p) & (F.col("time_level") == t), F.col(f"orders_{p}_{t}")) for p, t in product(PLACES, TIMES)))
    revenue = F.when(F.col("sold") > 0, F.col("sales")).cast(MONEY)
    profit = F.when(F.col("benefits") > 0, F.col("benefit")).cast(MONEY)
    # Without any item, the level over everything has a row of its own that no order belongs to.
    return report.where(own_orders > 0).select(
        "place_level", "time_level", *_KEYS, revenue.alias("revenue"), profit.alias("profit"),
        ratio2(profit * 100, revenue).alias("margin_percent"), own_orders.alias("orders"))


# DuckDB statement of the same result, used by the tests.
PROFIT_REPORT_SQL = f"""
WITH j AS (
  SELECT f.order_id, f.sales, f.benefit_per_order AS b, l.market, l.order_country, d.year, d.month
  FROM (SELECT * FROM fact_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1) f
  JOIN dim_order_location l ON f.order_location_key = l.order_location_key JOIN dim_date d ON f.order_date_key = d.date_key),
g AS (
  SELECT CASE WHEN grouping(market) = 1 THEN 'all' WHEN grouping(order_country) = 1 THEN 'market' ELSE 'country' END AS place_level,
         CASE WHEN grouping(year) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'year' ELSE 'month' END AS time_level,
         market, order_country, year, month, CAST(sum(sales) AS DECIMAL(28,2)) AS revenue,
         CAST(sum(b) AS DECIMAL(28,2)) AS profit, count(DISTINCT order_id) AS orders
  FROM j GROUP BY GROUPING SETS (
    (market, order_country, year, month), (market, order_country, year), (market, order_country),
    (market, year, month), (market, year), (market), (year, month), (year), ()))
SELECT place_level, time_level, market, order_country, year, month, revenue, profit,
       {duck.ratio2('100 * profit', 'revenue', den_scale=2)} AS margin_percent, orders FROM g
"""
