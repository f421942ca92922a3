"""Declared schemas of the star schema's tables.

Reading with a declared schema means no schema inference pass over the files, and a file whose
columns drift from the model fails at read time instead of producing silently different types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_IN = T.DecimalType(18, 2)

FACT_ORDER_ITEM = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("order_location_key", T.IntegerType()),
        T.StructField("shipment_key", T.IntegerType()),
        T.StructField("order_date_key", T.IntegerType()),
        T.StructField("sales", MONEY_IN),
        T.StructField("order_item_quantity", T.IntegerType()),
        T.StructField("benefit_per_order", MONEY_IN),
        T.StructField("days_for_shipping_real", T.IntegerType()),
        T.StructField("delivery_status", T.StringType()),
        T.StructField("late_delivery_risk", T.BooleanType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

DIM_CUSTOMER = T.StructType(
    [
        T.StructField("customer_key", T.LongType()),
        T.StructField("customer_fname", T.StringType()),
        T.StructField("customer_lname", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
    ]
)

DIM_PRODUCT = T.StructType(
    [
        T.StructField("product_key", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category_key", T.IntegerType()),
        T.StructField("product_price", MONEY_IN),
    ]
)

DIM_ORDER_LOCATION = T.StructType(
    [
        T.StructField("order_location_key", T.IntegerType()),
        T.StructField("market", T.StringType()),
        T.StructField("order_country", T.StringType()),
        T.StructField("order_city", T.StringType()),
    ]
)

DIM_SHIPMENT = T.StructType(
    [
        T.StructField("shipment_key", T.IntegerType()),
        T.StructField("shipping_mode", T.StringType()),
        T.StructField("days_for_shipment_scheduled", T.IntegerType()),
    ]
)

DIM_DATE = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
    ]
)

#: Table name -> declared schema.
TABLES = {
    "fact_order_item": FACT_ORDER_ITEM,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_order_location": DIM_ORDER_LOCATION,
    "dim_shipment": DIM_SHIPMENT,
    "dim_date": DIM_DATE,
}
