"""The sliced sequence and ranking operators with tiny slices, against plain SQL windows.

Tiny slice widths force every group across many slices, which exercises the joins between slices,
days and value ranges that large groups rely on.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum
from orderlens.operators.ranking import rank_within_groups
from orderlens.operators.sequences import previous_in_sequence
from orderlens.sources.star import Star
from tests.compare import assert_same


@pytest.mark.parametrize("width", [1, 3, 1000])
def test_previous_item_with_small_slices(spark, odd_dir, width):
    fact = Star.load(spark, odd_dir).fact
    out = previous_in_sequence(fact, "customer_key", "order_date_key", ["order_item_id", "loaded_at"], "sales",
                               "previous_sales", slice_width=width)
    sql = """
        SELECT customer_key, order_item_id, loaded_at, sales,
               lag(sales) OVER (PARTITION BY customer_key ORDER BY order_date_key, order_item_id, loaded_at)
                 AS previous_sales
        FROM fact_order_item"""
    assert_same(out.select("customer_key", "order_item_id", "loaded_at", "sales", "previous_sales"), odd_dir, sql)


@pytest.mark.parametrize("ascending", [True, False])
@pytest.mark.parametrize("method", ["rank", "row_number"])
def test_ranking_with_small_slices(spark, odd_dir, ascending, method):
    fact = Star.load(spark, odd_dir).fact
    totals = fact.groupBy("customer_key", "order_id").agg(money_sum("sales").alias("t"))
    out = rank_within_groups(totals, ["customer_key"], "t", "r", ascending=ascending, method=method,
                             tie_breaker="order_id", value_slice_width=5, id_slice_width=3)
    direction = "ASC NULLS LAST" if ascending else "DESC NULLS FIRST"
    order = f"t {direction}" + (", order_id" if method == "row_number" else "")
    sql = f"""
        SELECT customer_key, order_id, t, CAST({method}() OVER (PARTITION BY customer_key ORDER BY {order}) AS INTEGER) AS r
        FROM (SELECT customer_key, order_id, CAST(sum(sales) AS DECIMAL(28,2)) AS t
              FROM fact_order_item GROUP BY customer_key, order_id)"""
    assert_same(out.select("customer_key", "order_id", "t", "r"), odd_dir, sql)


def test_ranking_ties_across_id_slices(spark):
    # Made-up orders: one customer with many equal totals spread over several id slices.
    rows = [(1, i, 10) for i in range(20)] + [(1, 100 + i, 5) for i in range(5)] + [(None, 7, 3), (None, 8, 3)]
    df = spark.createDataFrame(rows, "customer_key long, order_id long, t long").withColumn(
        "t", F.col("t").cast("decimal(28,2)")
    )
    out = rank_within_groups(df, ["customer_key"], "t", "r", method="row_number", tie_breaker="order_id",
                             value_slice_width=1, id_slice_width=4)
    got = {(r["customer_key"], r["order_id"]): r["r"] for r in out.collect()}
    assert [got[(1, 100 + i)] for i in range(5)] == [1, 2, 3, 4, 5]
    assert [got[(1, i)] for i in range(20)] == list(range(6, 26))
    assert (got[(None, 7)], got[(None, 8)]) == (1, 2)
