"""The star schema as a bundle of DataFrames.

:class:`Star` holds the order-item fact table and its five dimensions.  Analyses join only the
dimensions they name, always as inner joins, so fact-only analyses keep rows whose keys have no
dimension row.

Join strategy is left to Spark: the location, shipment and date dimensions are small and fall under
the session's broadcast threshold (a size check Spark makes from file statistics and, with adaptive
execution, again from runtime sizes), while customers and products grow with the data and are joined
with a sort-merge join when they exceed it.  No join carries an unconditional broadcast hint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.schemas import TABLES

#: Dimension short name -> (table name, fact column, dimension column).
DIMENSIONS = {
    "customer": ("dim_customer", "customer_key", "customer_key"),
    "product": ("dim_product", "product_key", "product_key"),
    "location": ("dim_order_location", "order_location_key", "order_location_key"),
    "shipment": ("dim_shipment", "shipment_key", "shipment_key"),
    "date": ("dim_date", "order_date_key", "date_key"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Star:
    """The fact table and its dimensions."""

    fact: DataFrame
    customer: DataFrame
    product: DataFrame
    location: DataFrame
    shipment: DataFrame
    date: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Star":
        """Lazily read all six tables from a folder of ``<table>.parquet`` files."""
        return cls(
            fact=read_table(spark, folder, "fact_order_item"),
            customer=read_table(spark, folder, "dim_customer"),
            product=read_table(spark, folder, "dim_product"),
            location=read_table(spark, folder, "dim_order_location"),
            shipment=read_table(spark, folder, "dim_shipment"),
            date=read_table(spark, folder, "dim_date"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "Star":
        """Read the six tables (or views) by name from the session catalog.

        Columns are selected by their declared names and cast to their declared types, so a catalog
        table with extra columns or wider types still yields the model's schema; a missing column
        fails at analysis time.
        """
        def table(name: str) -> DataFrame:
            qualified = f"{database}.{name}" if database else name
            frame = spark.table(qualified)
            return frame.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])

        return cls(
            fact=table("fact_order_item"),
            customer=table("dim_customer"),
            product=table("dim_product"),
            location=table("dim_order_location"),
            shipment=table("dim_shipment"),
            date=table("dim_date"),
        )

    def with_fact(self, fact: DataFrame) -> "Star":
        """The same dimensions around another fact DataFrame (for example the current versions)."""
        return Star(fact, self.customer, self.product, self.location, self.shipment, self.date)

    def dimension(self, name: str) -> DataFrame:
        return getattr(self, name)

    def joined(self, *names: str, fact: DataFrame | None = None) -> DataFrame:
        """The fact rows inner-joined to the named dimensions.

        The date dimension is attached on ``order_date_key = date_key``; its key column is dropped so
        that the result carries the fact's ``order_date_key`` only.
        """
        out = self.fact if fact is None else fact
        for name in names:
            table, fact_col, dim_col = DIMENSIONS[name]
            dim = self.dimension(name)
            if fact_col != dim_col:
                dim = dim.withColumnRenamed(dim_col, fact_col)
            out = out.join(dim, on=fact_col, how="inner")
        return out


def load_star(spark: SparkSession, folder: str) -> Star:
    """Shorthand for :meth:`Star.load`."""
    return Star.load(spark, folder)
