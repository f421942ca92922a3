"""Marts over the order-item feed that count only the latest version of each item.

Each run takes in what has arrived, picks the current versions and writes the mart as a new table.  A newer version
so replaces what an older one contributed, also where it moves to another month, and rows that are loaded long after
their order date count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.aggregates import latest_versions
from orderlens.operators.catalog import write_table
from orderlens.plans.mart import customer_revenue_frame, monthly_market_revenue_frame
from orderlens.session import run_output_path
from orderlens.sources.star import Star
from orderlens.streaming.upsert import feed_versions


def monthly_market_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly market mart over the fact feed in ``folder``."""
    current = latest_versions(feed_versions(spark, folder))
    frame = monthly_market_revenue_frame(Star.load(spark, folder).with_fact(current))
    return write_table(frame, run_output_path(spark, folder, "monthly_market_revenue_stream"))


def customer_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per customer over the fact feed in ``folder``."""
    frame = customer_revenue_frame(latest_versions(feed_versions(spark, folder)))
    return write_table(frame, run_output_path(spark, folder, "customer_revenue_stream"))


# DuckDB statements of the same results, used by the tests.

_LATEST = """
SELECT * FROM fact_order_item
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1
"""

MONTHLY_MARKET_REVENUE_STREAM_SQL = f"""
SELECT d.year, d.month, d.month_name, l.market,
       CAST(sum(f.sales) AS DECIMAL(28,2)) AS tot_revenue, count(DISTINCT f.order_id) AS tot_orders
FROM ({_LATEST}) f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY d.year, d.month, d.month_name, l.market
"""

CUSTOMER_REVENUE_STREAM_SQL = f"""
SELECT customer_key, CAST(sum(sales) AS DECIMAL(28,2)) AS customer_revenues,
       count(DISTINCT order_id) AS total_orders
FROM ({_LATEST}) GROUP BY customer_key
"""
