"""Reading the star schema with declared schemas, and the inner dimension joins."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.sources.schemas import TABLES
from orderlens.sources.star import Star


def test_tables_read_with_declared_schemas(spark, sf_small):
    star = Star.load(spark, sf_small)
    for name, frame in [("fact_order_item", star.fact), ("dim_customer", star.customer),
                        ("dim_product", star.product), ("dim_order_location", star.location),
                        ("dim_shipment", star.shipment), ("dim_date", star.date)]:
        assert [(f.name, f.dataType) for f in frame.schema.fields] == [
            (f.name, f.dataType) for f in TABLES[name].fields
        ]
        assert frame.count() > 0


def test_joins_are_inner_and_keep_fact_rows_once(spark, odd_dir):
    star = Star.load(spark, odd_dir)
    fact_rows = star.fact.count()
    joined = star.joined("location", "date", "shipment")
    matched = star.fact.join(star.location.select("order_location_key"), "order_location_key").join(
        star.date.select(F.col("date_key").alias("order_date_key")), "order_date_key"
    ).join(star.shipment.select("shipment_key"), "shipment_key").count()
    assert joined.count() == matched <= fact_rows
    assert "date_key" not in joined.columns and "order_date_key" in joined.columns


def test_pre_aggregated_rows_can_take_the_fact_place(spark, odd_dir):
    star = Star.load(spark, odd_dir)
    per_location = star.fact.groupBy("order_location_key").agg(F.sum("sales").alias("s"))
    joined = star.joined("location", fact=per_location)
    assert set(joined.columns) == {"order_location_key", "s", "market", "order_country", "order_city"}


def test_catalog_tables_give_the_same_results(spark, odd_dir):
    from orderlens.plans import dashboards
    from orderlens.sources.star import read_table

    for name in TABLES:
        read_table(spark, odd_dir, name).createOrReplaceTempView(name)
    from_catalog = Star.from_catalog(spark)
    from_files = Star.load(spark, odd_dir)
    a = dashboards.executive_kpi(from_catalog)
    b = dashboards.executive_kpi(from_files)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
