"""Take in the raw order-item feed as it arrives, and keep a current table: the latest version of every item.

The feed is a stream of Parquet files with the declared fact schema.  Spark's own file sink appends every batch to a
table of versions, and with its checkpoint a stopped job resumes without losing or repeating one.  The current table
is then a plain aggregation: the row with the greatest ``loaded_at`` of each item, however the rows were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.aggregates import latest_versions
from orderlens.operators.catalog import write_table
from orderlens.session import join_path, output_path, run_output_path
from orderlens.sources.schemas import FACT_ORDER_ITEM


def read_feed(spark: SparkSession, feed_dir: str, file_glob: str = "*.parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed folder as a stream of fact rows with the declared schema."""
    reader = spark.readStream.schema(FACT_ORDER_ITEM).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def read_fact_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``fact_order_item`` in ``folder`` as a stream, stored as one file or as a folder of parts.

    A streaming source takes a folder or a pattern; the pattern matches just the table's own name.
    """
    return spark.readStream.schema(FACT_ORDER_ITEM).parquet(join_path(folder, "fact_order_item.parque[t]"))


def take_in(feed: DataFrame, base: str) -> DataFrame:
    """Append what has arrived since the last run to the versions below ``base``; returns all of them."""
    versions = join_path(base, "versions")
    query = (
        feed.writeStream.format("parquet").option("checkpointLocation", join_path(base, "checkpoint"))
        .trigger(availableNow=True).start(versions)
    )
    query.awaitTermination()
    return feed.sparkSession.read.schema(feed.schema).parquet(versions)


def feed_versions(spark: SparkSession, folder: str) -> DataFrame:
    """All versions of the fact table in ``folder`` that have arrived, which every job over the feed shares.

    A stream reads each file once.  A table that was replaced therefore gets a stream of its own: the oldest file
    tells, since files that are added are newer.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(join_path(folder, "fact_order_item.parquet"))
    oldest = files.agg(F.min(F.struct("modificationTime", "path", "length")).alias("file"))
    since = oldest.select(F.sha1(F.to_json("file"))).first()[0][:12]
    return take_in(read_fact_feed(spark, folder), join_path(output_path(spark, folder, "feed"), since))


def upsert_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Take in the feed found in ``folder``, write the current table and return it."""
    current = latest_versions(feed_versions(spark, folder))
    return write_table(current, run_output_path(spark, folder, "upsert_order_items"))


# DuckDB statement of the same result, used by the tests.
UPSERT_ORDER_ITEMS_SQL = """
SELECT * FROM fact_order_item
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1
"""
