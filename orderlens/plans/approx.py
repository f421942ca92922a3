"""Approximate distinct counts and quantiles with stated error bounds.

Both run as ordinary partial/final aggregations with fixed-size sketches (HyperLogLog++ registers,
quantile summaries), so a group's state does not grow with its rows and a hot group costs no more
memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import MONEY
from orderlens.sources.star import Star

#: Relative standard deviation requested from HyperLogLog++; 0.01 keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
#: Accuracy of the quantile summary; the rank error is at most ``1 / QUANTILE_ACCURACY`` of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_market_month(star: Star, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per market and month."""
    joined = star.joined("location", "date")
    return joined.groupBy("market", "year", "month").agg(
        F.approx_count_distinct("customer_key", rsd).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(star: Star, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per market: number of orders with revenue, and approximate 50th, 90th, 99th percentile totals."""
    joined = star.joined("location")
    orders = joined.groupBy("market", "order_id").agg(F.sum("sales").cast(MONEY).alias("t")).where(
        F.col("t").isNotNull()
    )
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    out = orders.groupBy("market").agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
    return out.select(
        "market",
        "order_count",
        F.col("q")[0].cast(MONEY).alias("p50"),
        F.col("q")[1].cast(MONEY).alias("p90"),
        F.col("q")[2].cast(MONEY).alias("p99"),
    )
