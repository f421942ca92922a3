"""The monthly mart and the two revenue snapshots, under fixed names that later sessions read.

* ``monthly_market_revenue`` is a view over the tables' files: it includes rows that are added later.
* ``customer_revenue_snapshot`` and ``segment_revenue_snapshot`` keep their values until they are taken again.

Names live in the session's catalog.  With a catalog that outlives the application (a metastore), so do they.
Reports that need a mart's rows over and over read a stored copy, which is made again only after a table changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numeric import MONEY, money_sum
from orderlens.operators.catalog import publish_query, store_once
from orderlens.plans import mart
from orderlens.sources.star import Star

MONTHLY_MART = "monthly_market_revenue"
CUSTOMER_SNAPSHOT = "customer_revenue_snapshot"
SEGMENT_SNAPSHOT = "segment_revenue_snapshot"
#: The tables that each result is made from.
SOURCES = {
    MONTHLY_MART: ("fact_order_item", "dim_order_location", "dim_date"),
    CUSTOMER_SNAPSHOT: ("fact_order_item",),
    SEGMENT_SNAPSHOT: ("fact_order_item", "dim_customer"),
}
#: The mart as the catalog has it; :func:`orderlens.plans.mart.monthly_market_revenue_frame` is the same in DataFrames.
MONTHLY_MART_VIEW = """
SELECT year, month, month_name, market, CAST(sum(sales) AS DECIMAL(28,2)) AS tot_revenue,
       count(DISTINCT order_id) AS tot_orders
FROM fact_order_item JOIN dim_order_location USING (order_location_key) JOIN dim_date ON order_date_key = date_key
GROUP BY year, month, month_name, market
"""


def _stored_name(spark: SparkSession, folder: str, name: str) -> str:
    star = Star.load(spark, folder)
    build = {
        MONTHLY_MART: lambda: mart.monthly_market_revenue_frame(star),
        CUSTOMER_SNAPSHOT: lambda: mart.customer_revenue_frame(star.fact),
        SEGMENT_SNAPSHOT: lambda: mart.segment_revenue_frame(star),
    }
    return store_once(spark, folder, name, SOURCES[name], build[name])


def stored(spark: SparkSession, folder: str, name: str = MONTHLY_MART) -> DataFrame:
    """The rows of one of the three results for the folder's tables as they are now, read from its stored copy."""
    return spark.table(_stored_name(spark, folder, name))


def publish_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly mart of the folder's tables and read it by its name."""
    return publish_query(spark, MONTHLY_MART, MONTHLY_MART_VIEW, folder, SOURCES[MONTHLY_MART])


def take_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Take one of the two snapshots, replacing the one before, and read it by its name."""
    return publish_query(spark, name, f"SELECT * FROM {_stored_name(spark, folder, name)}")


def _left_out(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Revenue of the fact rows that each result leaves out, because a key is unknown or missing."""
    star = Star.load(spark, folder)
    places = star.fact.groupBy("order_location_key", "order_date_key").agg(F.sum("sales").alias("sales"))
    known = places.join(star.location, "order_location_key", "left_semi").join(
        star.date.withColumnRenamed("date_key", "order_date_key"), "order_date_key", "left_semi")
    customers = star.fact.groupBy("customer_key").agg(F.sum("sales").alias("sales"))
    return {
        MONTHLY_MART: places.unionByName(known.withColumn("sales", -F.col("sales"))),
        CUSTOMER_SNAPSHOT: customers.limit(0),
        SEGMENT_SNAPSHOT: customers.join(star.customer, "customer_key", "left_anti"),
    }


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all three and check them: one row per name, with its rows, its revenue and the revenue it leaves out.

    What a result has and what it leaves out must add up to all sales; otherwise, as when a dimension has a
    key twice, the job fails.  Running it again on the same tables changes nothing.
    """
    revenue = {MONTHLY_MART: "tot_revenue", CUSTOMER_SNAPSHOT: "customer_revenues", SEGMENT_SNAPSHOT: "customer_sales"}
    publish_mart(spark, folder)
    results = {MONTHLY_MART: stored(spark, folder)} | {
        name: take_snapshot(spark, folder, name) for name in (CUSTOMER_SNAPSHOT, SEGMENT_SNAPSHOT)}
    none = F.lit(0).cast(MONEY)
    left_out = _left_out(spark, folder)
    rows = None
    for name, result in results.items():
        rest = left_out[name].agg(F.coalesce(money_sum("sales"), none)).scalar()
        row = result.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(money_sum(revenue[name]), none).alias("revenue")).select(
            F.lit(name).alias("result"), "row_count", "revenue", rest.alias("left_out_revenue"))
        rows = row if rows is None else rows.unionByName(row)
    sales = Star.load(spark, folder).fact.agg(F.coalesce(money_sum("sales"), none)).first()[0]
    report = rows.collect()
    wrong = [row["result"] for row in report if row["revenue"] + row["left_out_revenue"] != sales]
    if wrong:
        raise ValueError(f"{', '.join(wrong)}: revenue doesn't add up to total sales of {sales}")
    return spark.createDataFrame(report, rows.schema)


# DuckDB statement of the same result, used by the tests.

PUBLISH_MARTS_SQL = f"""
WITH sold AS (SELECT coalesce(sum(sales), 0) AS s FROM fact_order_item)
SELECT result, n AS row_count, CAST(r AS DECIMAL(28,2)) AS revenue, CAST(s - r AS DECIMAL(28,2)) AS left_out_revenue
FROM sold, (
  SELECT '{MONTHLY_MART}' AS result, count(*) AS n, coalesce(sum(tot_revenue), 0) AS r FROM ({mart.MONTHLY_MARKET_REVENUE_SQL})
  UNION ALL
  SELECT '{CUSTOMER_SNAPSHOT}', count(*), coalesce(sum(customer_revenues), 0) FROM ({mart.CUSTOMER_REVENUE_SNAPSHOT_SQL})
  UNION ALL
  SELECT '{SEGMENT_SNAPSHOT}', count(*), coalesce(sum(customer_sales), 0) FROM ({mart.SEGMENT_REVENUE_SNAPSHOT_SQL}))
"""
