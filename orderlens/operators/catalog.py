"""Named results: views (re-evaluated on every read) and snapshots (stored once).

* :func:`publish_query` names a SQL statement over a folder's files in the catalog.  Every session that uses
  the catalog finds it, and each read lists the files again, so it includes rows that were added.
* :func:`store_once` keeps a result in the catalog for as long as the tables it was made from stay the same.
* :func:`replace_view` names a DataFrame for the rest of the session; it keeps the files listed when it was made.
* :func:`snapshot` stores a result once (a reliable checkpoint in the cluster's shared checkpoint
  folder) and publishes it under a name; later reads reuse the stored rows without recomputing, and
  the rows survive the loss of the executors that computed them.
* :func:`write_table` writes a result as a new Parquet table at a given path and reads it back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import checkpoint_root, join_path, run_output_path


def _files(path: str) -> str:
    """A Parquet file or folder as a table in SQL."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_query(spark: SparkSession, name: str, sql: str, folder: str = "", tables: Iterable[str] = ()) -> DataFrame:
    """Name a statement in the catalog, replacing an earlier one, and read it.

    The statement may use the ``tables`` of ``folder`` by their names.  A temporary view of the session that has
    the name is dropped, since it would hide the published one.
    """
    sources = ", ".join(f"{table} AS (SELECT * FROM {_files(join_path(folder, table + '.parquet'))})" for table in tables)
    spark.catalog.dropTempView(name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {f'WITH {sources} ' if sources else ''}{sql}")
    return spark.table(name)


def data_state(spark: SparkSession, folder: str, tables: Iterable[str]) -> str:
    """A short text that changes when a file of one of the tables is added, removed or written again.

    Only names, sizes and times of files are read.
    """
    paths = [join_path(folder, table + ".parquet") for table in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    state = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.hex(F.coalesce(state, F.lit(0))))).first()[0].zfill(16)


def store_once(spark: SparkSession, folder: str, name: str, tables: Iterable[str], build: Callable[[], DataFrame]) -> str:
    """Name of a view with what ``build`` returns for the folder's tables; it only runs if they changed since the last time.

    The rows are written to a new folder and then named in the catalog, so readers never meet half a result.  What
    was stored for an earlier state of the tables stays as it is.
    """
    state = f"{name}_{data_state(spark, folder, tables)}"
    if not spark.catalog.tableExists(state):
        path = run_output_path(spark, folder, name)
        build().write.parquet(path)
        publish_query(spark, state, f"SELECT * FROM {_files(path)}")
    return state


def compute_once(df: DataFrame) -> DataFrame:
    """The same rows, kept in the cluster's shared checkpoint folder, for results that several branches read."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def replace_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as temporary view ``name`` (replacing any earlier one) and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Drop temporary view ``name`` if present; True when a view was dropped."""
    return spark.catalog.dropTempView(name)


def snapshot(df: DataFrame, name: str) -> DataFrame:
    """Store ``df`` once and publish it as view ``name``; returns the stored DataFrame."""
    stored = compute_once(df)
    stored.createOrReplaceTempView(name)
    return stored


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return a DataFrame reading it.

    The path must not exist yet: a table is never overwritten, so no earlier result is deleted.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
