"""Item lookups: filters, sorts and limits over the raw fact rows.

Every fact row counts here, repeated loads and older versions included, and no dimension is joined,
so rows with unknown keys stay.  Comparisons on stored columns (``sales > 500``) reach the Parquet
scan as pushed filters; the case-insensitive status test runs right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numeric import amount
from orderlens.functions.text import late_any_case
from orderlens.operators.topk import top_k
from orderlens.sources.star import Star


def high_value_items(star: Star, over: float = 500) -> DataFrame:
    """Every fact row with ``sales > over`` (NULL sales excluded)."""
    return star.fact.where(F.col("sales") > amount(over)).select("sales", "order_id", "order_item_id")


def high_value_late_items(star: Star, over: float = 500) -> DataFrame:
    """Rows with ``sales > over`` whose status reads ``late delivery`` in any letter case."""
    f = star.fact
    return f.where((F.col("sales") > amount(over)) & late_any_case()).select("sales", "delivery_status")


def high_value_or_late_items(star: Star, over: float = 500) -> DataFrame:
    """Rows with ``sales > over`` or a late status; a NULL in one test does not block the other."""
    f = star.fact
    return f.where((F.col("sales") > amount(over)) | late_any_case()).select("sales", "delivery_status")


def high_value_late_fast_items(star: Star, over: float = 500, under_days: int = 2) -> DataFrame:
    """High sales AND late status AND fewer than ``under_days`` real shipping days."""
    cond = (F.col("sales") > amount(over)) & late_any_case() & (F.col("days_for_shipping_real") < under_days)
    return star.fact.where(cond).select("sales", "delivery_status", "days_for_shipping_real")


def high_value_late_or_fast_items(star: Star, over: float = 500, under_days: int = 2) -> DataFrame:
    """High sales AND (late status OR fewer than ``under_days`` real shipping days)."""
    cond = (F.col("sales") > amount(over)) & (late_any_case() | (F.col("days_for_shipping_real") < under_days))
    return star.fact.where(cond).select("sales", "delivery_status", "days_for_shipping_real")


def top_item_sales(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` largest sales values; NULL counts as larger than any number."""
    return top_k(star.fact.select("sales"), k, [F.col("sales").desc_nulls_first()])


def bottom_item_sales(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` smallest sales values; NULL counts as larger than any number."""
    return top_k(star.fact.select("sales"), k, [F.col("sales").asc_nulls_last()])


def delivery_statuses(star: Star) -> DataFrame:
    """Distinct status values, compared exactly (variant spellings stay apart)."""
    return star.fact.select("delivery_status").distinct()


def lowest_sales_item_details(star: Star, k: int = 30) -> DataFrame:
    """Quantity and benefit of the ``k`` rows with the smallest sales (ties broken by item id)."""
    order = [F.col("sales").asc_nulls_last(), F.col("order_item_id").asc_nulls_last(), F.col("loaded_at").asc()]
    cols = ["order_id", "sales", "order_item_quantity", "benefit_per_order"]
    return top_k(star.fact, k, order).select(*cols)


def lowest_profit_items(star: Star, k: int = 5) -> DataFrame:
    """The ``k`` rows with the smallest benefit (losses first; ties broken by item id)."""
    order = [
        F.col("benefit_per_order").asc_nulls_last(),
        F.col("order_item_id").asc_nulls_last(),
        F.col("loaded_at").asc(),
    ]
    cols = ["order_id", "order_item_id", "sales", "benefit_per_order"]
    return top_k(star.fact, k, order).select(*cols)


# DuckDB statements of the same results, used by the tests.

HIGH_VALUE_ITEMS_SQL = """
SELECT sales, order_id, order_item_id FROM fact_order_item WHERE sales > 500
"""

HIGH_VALUE_LATE_ITEMS_SQL = """
SELECT sales, delivery_status FROM fact_order_item
WHERE sales > 500 AND delivery_status ILIKE 'late delivery'
"""

HIGH_VALUE_OR_LATE_ITEMS_SQL = """
SELECT sales, delivery_status FROM fact_order_item
WHERE sales > 500 OR delivery_status ILIKE 'late delivery'
"""

HIGH_VALUE_LATE_FAST_ITEMS_SQL = """
SELECT sales, delivery_status, days_for_shipping_real FROM fact_order_item
WHERE sales > 500 AND delivery_status ILIKE 'late delivery' AND days_for_shipping_real < 2
"""

HIGH_VALUE_LATE_OR_FAST_ITEMS_SQL = """
SELECT sales, delivery_status, days_for_shipping_real FROM fact_order_item
WHERE sales > 500 AND (delivery_status ILIKE 'late delivery' OR days_for_shipping_real < 2)
"""

TOP_ITEM_SALES_SQL = """
SELECT sales FROM fact_order_item ORDER BY sales DESC NULLS FIRST LIMIT 10
"""

BOTTOM_ITEM_SALES_SQL = """
SELECT sales FROM fact_order_item ORDER BY sales ASC NULLS LAST LIMIT 5
"""

DELIVERY_STATUSES_SQL = """
SELECT DISTINCT delivery_status FROM fact_order_item
"""

LOWEST_SALES_ITEM_DETAILS_SQL = """
SELECT order_id, sales, order_item_quantity, benefit_per_order FROM fact_order_item
ORDER BY sales ASC NULLS LAST, order_item_id ASC NULLS LAST, loaded_at ASC LIMIT 30
"""

LOWEST_PROFIT_ITEMS_SQL = """
SELECT order_id, order_item_id, sales, benefit_per_order FROM fact_order_item
ORDER BY benefit_per_order ASC NULLS LAST, order_item_id ASC NULLS LAST, loaded_at ASC LIMIT 5
"""
