"""Referential checks of the star schema's links.

For every dimension link of the fact table the report counts fact rows that match a dimension row,
have a NULL key, or point at a key the dimension lacks, plus the dimension's size and its repeated
keys.  The fact side is first reduced to one row per key value with its row count, so each check
joins distinct keys rather than fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.star import DIMENSIONS, Star

#: Link name -> dimension short name, in report order.
LINKS = ["customer", "product", "order_location", "shipment", "date"]
_DIM_OF = {"customer": "customer", "product": "product", "order_location": "location",
           "shipment": "shipment", "date": "date"}


def _link_report(star: Star, link: str) -> DataFrame:
    dim_name = _DIM_OF[link]
    _, fact_col, dim_col = DIMENSIONS[dim_name]
    fact_keys = star.fact.groupBy(F.col(fact_col).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    dim_keys = star.dimension(dim_name).groupBy(F.col(dim_col).alias("dk")).agg(F.count(F.lit(1)).alias("dn"))
    matched = fact_keys.join(dim_keys, F.col("k") == F.col("dk"), "left")
    fact_side = matched.agg(
        F.lit(link).alias("dimension"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(F.col("dk").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_key_rows"),
        F.coalesce(
            F.sum(F.when(F.col("k").isNotNull() & F.col("dk").isNull(), F.col("n"))), F.lit(0)
        ).cast("bigint").alias("orphan_rows"),
        F.count_if(F.col("k").isNotNull() & F.col("dk").isNull()).alias("orphan_keys"),
    )
    dim_side = dim_keys.agg(
        F.lit(link).alias("dimension"),
        F.coalesce(F.sum("dn"), F.lit(0)).cast("bigint").alias("dimension_rows"),
        F.count_if(F.col("dn") > 1).alias("repeated_dimension_keys"),
    )
    return fact_side.join(dim_side, "dimension")


def star_integrity_checks(star: Star) -> DataFrame:
    """One row per dimension link: matched, NULL-key and orphan fact rows, orphan keys, dimension size."""
    return reduce(DataFrame.unionByName, [_link_report(star, link) for link in LINKS])


def _link_sql(link: str, fact_col: str, table: str, dim_col: str) -> str:
    return f"""
SELECT '{link}' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.{fact_col} IN (SELECT {dim_col} FROM {table})) AS matched_rows,
       count(*) FILTER (WHERE f.{fact_col} IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE f.{fact_col} IS NOT NULL AND f.{fact_col} NOT IN (SELECT {dim_col} FROM {table}))
         AS orphan_rows,
       count(DISTINCT f.{fact_col}) FILTER (WHERE f.{fact_col} NOT IN (SELECT {dim_col} FROM {table}))
         AS orphan_keys,
       (SELECT count(*) FROM {table}) AS dimension_rows,
       (SELECT count(*) FROM (SELECT {dim_col} FROM {table} GROUP BY 1 HAVING count(*) > 1))
         AS repeated_dimension_keys
FROM fact_order_item f"""


# DuckDB statement of the same result, used by the tests.
STAR_INTEGRITY_CHECKS_SQL = " UNION ALL ".join(
    _link_sql(link, DIMENSIONS[_DIM_OF[link]][1], DIMENSIONS[_DIM_OF[link]][0], DIMENSIONS[_DIM_OF[link]][2])
    for link in LINKS
)
