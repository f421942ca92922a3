"""Totals over everything beyond a value, such as the revenue of all products that sell better.

A running total over a whole table, written as one window, would sort all rows in one task.  Here Spark deals the
distinct values out by range.  A running total inside each range and another over the ranges' sums add up to the
same, so no task sorts more than one range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.operators.catalog import compute_once


def total_beyond(rows: DataFrame, value_col: str, weight: Column, out_col: str, above: bool = True,
                 ranges: int | None = None) -> DataFrame:
    """Each distinct value with the sum of ``weight`` over all rows with a strictly larger (or smaller) value.

    Values and weights must not be NULL.  Nothing beyond a value gives 0.  There are as many ``ranges`` as shuffle
    partitions unless told otherwise.
    """
    per_value = rows.groupBy(value_col).agg(F.sum(weight).alias("__weight"))
    dealt = per_value.repartitionByRange(ranges, value_col) if ranges else per_value.repartitionByRange(value_col)
    # Stored at once: dealing the values out again might draw other borders.
    ranged = compute_once(dealt.withColumn("__range", F.spark_partition_id()))

    def before(order: str, *partition: str) -> WindowSpec:
        return Window.partitionBy(*partition).orderBy(F.desc(order) if above else F.asc(order)).rowsBetween(
            Window.unboundedPreceding, -1)

    sums = ranged.groupBy("__range").agg(F.sum("__weight").alias("__sum"))
    sums = sums.select("__range", F.coalesce(F.sum("__sum").over(before("__range")), F.lit(0)).alias("__others"))
    inside = F.coalesce(F.sum("__weight").over(before(value_col, "__range")), F.lit(0))
    return ranged.withColumn("__inside", inside).join(sums, "__range").select(
        value_col, (F.col("__others") + F.col("__inside")).alias(out_col))
