"""Turn the raw feed into a trusted table of order items, and set aside the rows whose keys are unknown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.aggregates import latest_versions
from orderlens.operators.catalog import write_table
from orderlens.session import join_path
from orderlens.sources.schemas import FACT_ORDER_ITEM
from orderlens.sources.star import DIMENSIONS, Star

STATUSES = ("Advance shipping", "Late delivery", "Shipping on time", "Shipping canceled")
CLEAN = [
    "order_item_id", "order_id", "order_date", "customer_key", "customer_segment", "product_key", "product_name", "category_key",
    "market", "order_country", "shipping_mode", "sales", "order_item_quantity", "benefit_per_order", "delivery_status",
    "delay_days", "loaded_at",
]
#: What each dimension adds to an item.
_ADDED = {
    "customer": ["customer_segment"], "product": ["product_name", "category_key"], "location": ["market", "order_country"],
    "shipment": ["shipping_mode", "days_for_shipment_scheduled"], "date": ["full_date"],
}


def standard_status(status: str = "delivery_status") -> Column:
    """The status without spaces around it, in its usual spelling if it is a known one in any letter case."""
    trimmed = F.trim(F.col(status))
    known = F.create_map(*(F.lit(text) for name in STATUSES for text in (name.lower(), name)))
    return F.coalesce(F.element_at(known, F.lower(trimmed)), trimmed)


def checked_order_items(star: Star) -> DataFrame:
    """The current version of every item with its dimensions' attributes and the names of its unknown keys.

    A key is unknown if it isn't NULL and its dimension has no row for it.
    """
    items, unknown = latest_versions(star.fact), []
    for name, (_, fact_col, dim_col) in DIMENSIONS.items():
        known = star.dimension(name).select(F.col(dim_col).alias(fact_col), *_ADDED[name], F.lit(True).alias(f"knows_{name}"))
        items = items.join(known, fact_col, "left")
        unknown.append(F.when(F.col(fact_col).isNotNull() & F.col(f"knows_{name}").isNull(), F.lit(fact_col)))
    return items.select(
        *FACT_ORDER_ITEM.names, *(column for added in _ADDED.values() for column in added), F.array_compact(F.array(*unknown)).alias("unknown_keys"))


def clean_order_items(star: Star, path: str) -> DataFrame:
    """Write the clean and the quarantined items as tables below ``path``, in one pass, and read the clean one.

    The table ``part=clean`` has the columns :data:`CLEAN`, with standard statuses and the days an item was late.
    ``part=quarantine`` has the fact's columns as delivered and ``unknown_keys``.  Each item is in one of them once.
    """
    checked = checked_order_items(star)
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    good = F.size("unknown_keys") == 0
    rows = checked.withColumns({
        "part": F.when(good, "clean").otherwise("quarantine"), "order_date": F.col("full_date"), "delay_days": delay,
        "delivery_status": F.when(good, standard_status()).otherwise(F.col("delivery_status"))})
    wanted = dict.fromkeys(["part", *CLEAN, *FACT_ORDER_ITEM.names, "unknown_keys"])
    write_table(rows.select(*wanted), path, ["part"])
    return read_part(star, rows.select(*CLEAN), path, "clean")


def quarantined_order_items(star: Star, path: str) -> DataFrame:
    """The items that :func:`clean_order_items` set aside below ``path``, with the names of their unknown keys."""
    return read_part(star, checked_order_items(star).select(*FACT_ORDER_ITEM.names, "unknown_keys"), path, "quarantine")


def read_part(star: Star, like: DataFrame, path: str, part: str) -> DataFrame:
    """One of the two tables, with the columns of ``like``; without rows it has no folder, but the same columns."""
    written = star.fact.sparkSession.read.schema(like.withColumn("part", F.lit("")).schema).parquet(path)
    return written.where(F.col("part") == part).select(*like.columns)


# DuckDB statement of the clean table, used by the tests.
CLEAN_ORDER_ITEMS_SQL = """
SELECT f.order_item_id, f.order_id, d.full_date AS order_date, f.customer_key, c.customer_segment, f.product_key,
       p.product_name, p.category_key, l.market, l.order_country, s.shipping_mode, f.sales, f.order_item_quantity,
       f.benefit_per_order,
       CASE lower(trim(f.delivery_status, ' ')) WHEN 'advance shipping' THEN 'Advance shipping' WHEN 'late delivery' THEN 'Late delivery'
            WHEN 'shipping on time' THEN 'Shipping on time' WHEN 'shipping canceled' THEN 'Shipping canceled'
            ELSE trim(f.delivery_status, ' ') END AS delivery_status,
       f.days_for_shipping_real - s.days_for_shipment_scheduled AS delay_days, f.loaded_at
FROM (SELECT * FROM fact_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1) f
LEFT JOIN dim_customer c ON f.customer_key = c.customer_key LEFT JOIN dim_product p ON f.product_key = p.product_key
LEFT JOIN dim_order_location l ON f.order_location_key = l.order_location_key
LEFT JOIN dim_shipment s ON f.shipment_key = s.shipment_key LEFT JOIN dim_date d ON f.order_date_key = d.date_key
WHERE (f.customer_key IS NULL OR c.customer_key IS NOT NULL) AND (f.product_key IS NULL OR p.product_key IS NOT NULL)
  AND (f.order_location_key IS NULL OR l.order_location_key IS NOT NULL)
  AND (f.shipment_key IS NULL OR s.shipment_key IS NOT NULL) AND (f.order_date_key IS NULL OR d.date_key IS NOT NULL)
"""
