"""Per-customer analyses when one customer holds a third of all rows.

The test builds its own tables from the odd-rows copy: a third of the fact rows are reassigned to one
made-up wholesale customer (the rows are changed for the test only).  The sliced operators must give
exactly the answers of plain SQL windows, with small slice widths forcing the hot customer across
many slices.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderlens.functions.numeric import money_sum
from orderlens.operators.ranking import rank_within_groups
from orderlens.operators.sequences import previous_in_sequence
from orderlens.plans import customers, rankings
from orderlens.sources.star import Star, read_table
from orderlens.sources.schemas import TABLES
from tests.compare import assert_same

HOT_CUSTOMER = 99_999_999


@pytest.fixture(scope="module")
def hot_dir(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="orderlens-hot-")
    for name in TABLES:
        frame = read_table(spark, odd_dir, name)
        if name == "fact_order_item":
            frame = frame.withColumn(
                "customer_key",
                F.when(F.col("order_id") % 3 == 0, F.lit(HOT_CUSTOMER)).otherwise(F.col("customer_key")),
            )
        frame.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_hot_customer_holds_a_third(spark, hot_dir):
    fact = Star.load(spark, hot_dir).fact
    share = fact.where(F.col("customer_key") == HOT_CUSTOMER).count() / fact.count()
    assert 0.25 < share < 0.45


def test_previous_sale_with_a_hot_customer(spark, hot_dir):
    assert_same(customers.customer_previous_sale(Star.load(spark, hot_dir)), hot_dir, customers.CUSTOMER_PREVIOUS_SALE_SQL)
    fact = Star.load(spark, hot_dir).fact
    sliced = previous_in_sequence(fact, "customer_key", "order_date_key", ["order_item_id", "loaded_at"], "sales",
                                  "previous_sales", slice_width=7)
    sql = """
        SELECT customer_key, order_item_id, loaded_at,
               lag(sales) OVER (PARTITION BY customer_key ORDER BY order_date_key, order_item_id, loaded_at)
                 AS previous_sales
        FROM fact_order_item"""
    assert_same(sliced.select("customer_key", "order_item_id", "loaded_at", "previous_sales"), hot_dir, sql)


def test_rankings_with_a_hot_customer(spark, hot_dir):
    star = Star.load(spark, hot_dir)
    assert_same(rankings.customer_order_row_numbers(star), hot_dir, rankings.CUSTOMER_ORDER_ROW_NUMBERS_SQL)
    assert_same(rankings.customer_order_ranks(star), hot_dir, rankings.CUSTOMER_ORDER_RANKS_SQL)
    totals = star.fact.groupBy("customer_key", "order_id").agg(money_sum("sales").alias("t"))
    sliced = rank_within_groups(totals, ["customer_key"], "t", "r", method="row_number", tie_breaker="order_id",
                                value_slice_width=3, id_slice_width=5)
    sql = """
        SELECT customer_key, order_id,
               CAST(row_number() OVER (PARTITION BY customer_key ORDER BY t ASC NULLS LAST, order_id) AS INTEGER) AS r
        FROM (SELECT customer_key, order_id, CAST(sum(sales) AS DECIMAL(28,2)) AS t
              FROM fact_order_item GROUP BY customer_key, order_id)"""
    assert_same(sliced.select("customer_key", "order_id", "r"), hot_dir, sql)


def test_customer_totals_with_a_hot_customer(spark, hot_dir):
    star = Star.load(spark, hot_dir)
    assert_same(customers.items_with_customer_total(star), hot_dir, customers.ITEMS_WITH_CUSTOMER_TOTAL_SQL)
    assert_same(customers.customer_running_sales(star), hot_dir, customers.CUSTOMER_RUNNING_SALES_SQL)


def test_rows_without_a_tie_breaker_count_but_are_not_returned(spark):
    rows = [(1, 5, None), (1, 5, 9), (1, 5, 9), (1, 7, 2), (1, None, 3), (None, 5, 4), (None, 5, 1)]
    found = rank_within_groups(spark.createDataFrame(rows, "g int, v int, id long"), ["g"], "v", "r", method="row_number", tie_breaker="id",
                               value_slice_width=3, id_slice_width=5)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, 5, 9, 1), (1, 5, 9, 2), (1, 7, 2, 4), (1, None, 3, 5), (None, 5, 1, 1), (None, 5, 4, 2)]))
