"""Full rankings inside groups that may be very large.

A window ``PARTITION BY customer ORDER BY total`` sorts every row of a customer in one task.  When
one customer holds a large share of all orders, that task holds the same share of the data.  The
ranking here never puts more than a bounded number of rows into one window partition:

* ``rank = 1 + (rows of the group ordered strictly before the value)``.  The count of rows before a
  value is assembled from two prefix sums: over the group's *value slices* (fixed-width ranges of the
  value, so one slice row per occupied range) and, inside a slice, over its distinct values (at most
  ``slice_width / 0.01`` of them for money).  Both windows are bounded by the value range, not by the
  number of rows.
* For ``row_number`` the rows that tie on one value are numbered among themselves the same way,
  in slices of the tie-breaker (an id column): a prefix over the id slices of the tie, plus the
  position inside the slice, so a slice holds at most ``id_slice_width`` ids.

All counts are map-side combined aggregations, and the results are attached with equi-joins on
(group, value) or (group, value, id slice), which adaptive execution splits if a key is still skewed.
For ``row_number`` both prefixes are added up per id slice first, so the rows are joined only once.
Groups and (group, value) pairs travel as structs, which are never NULL and compare NULL fields as
equal, so NULL customers and NULL totals join like any other value with plain equi-joins.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Width of a value slice (in the value's units: 100.00 of money holds at most 10,000 cent values).
VALUE_SLICE_WIDTH = Decimal("100")
#: Width of an id slice for numbering tied rows.
ID_SLICE_WIDTH = 65536


def _ordered(col: Column, ascending: bool) -> Column:
    return col.asc_nulls_last() if ascending else col.desc_nulls_first()


def _exclusive_prefix(df: DataFrame, partition: Sequence[str], order: Sequence[Column], count_col: str,
                      out_col: str) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn(out_col, F.coalesce(F.sum(count_col).over(w), F.lit(0)))


def _before_values(counts: DataFrame, ascending: bool, width: Decimal | int) -> DataFrame:
    """(__gv, __before): the rows of a group before each of its values, from the number __n of rows with that value."""
    # The slice of a NULL value is NULL; inside a struct it joins like any other slice.
    counts = counts.select("__n", F.col("__gv.v").alias("__v"), F.struct(
        F.col("__gv.g").alias("g"), F.floor(F.col("__gv.v") / F.lit(Decimal(str(width)))).alias("slice")).alias("__vs"))
    slices = counts.groupBy("__vs").agg(F.sum("__n").alias("__slice_n")).withColumn("__g", F.col("__vs.g"))
    slices = _exclusive_prefix(slices, ["__g"], [_ordered(F.col("__vs.slice"), ascending)], "__slice_n", "__before_slice")
    counts = _exclusive_prefix(counts, ["__vs"], [_ordered(F.col("__v"), ascending)], "__n", "__before_value")
    return counts.join(slices.select("__vs", "__before_slice"), "__vs").select(
        F.struct(F.col("__vs.g").alias("g"), F.col("__v").alias("v")).alias("__gv"),
        (F.col("__before_slice") + F.col("__before_value")).alias("__before"))


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str,
    ascending: bool = True,
    method: str = "rank",
    tie_breaker: str | None = None,
    value_slice_width: Decimal | int = VALUE_SLICE_WIDTH,
    id_slice_width: int = ID_SLICE_WIDTH,
) -> DataFrame:
    """Add ``rank_col`` ranking ``value_col`` within ``group_cols``.

    Ascending order puts NULL values after every number; descending order puts them first.  NULL
    values tie with each other, and NULL group keys form their own group.  ``method`` is ``"rank"``
    (ties share a rank, gaps follow) or ``"row_number"`` (ties numbered consecutively by the integral
    ``tie_breaker`` column, ascending); rows without a ``tie_breaker`` are counted but not returned.
    """
    if method not in ("rank", "row_number"):
        raise ValueError(f"unknown ranking method {method!r}")
    if method == "row_number" and tie_breaker is None:
        raise ValueError("row_number needs an integral tie_breaker column")
    keyed = df.withColumn("__gv", F.struct(F.struct(*group_cols).alias("g"), F.col(value_col).alias("v")))
    if method == "rank":
        counts = keyed.groupBy("__gv").agg(F.count(F.lit(1)).alias("__n"))
        ranked = keyed.join(_before_values(counts, ascending, value_slice_width), "__gv")
        return ranked.withColumn(rank_col, (F.col("__before") + 1).cast("int")).drop("__gv", "__before")

    keyed = keyed.withColumn("__ids", F.struct(F.floor(F.col(tie_breaker) / F.lit(id_slice_width)).alias("slice")))
    ties = keyed.groupBy("__gv", "__ids").agg(F.count(F.lit(1)).alias("__tie_n"))
    ties = _exclusive_prefix(ties, ["__gv"], [F.col("__ids.slice").asc_nulls_last()], "__tie_n", "__before_tie")
    # The first slice of a tie also tells how many rows tie, so the rows aren't counted again for that.
    counts = ties.withColumn("__n", F.sum("__tie_n").over(Window.partitionBy("__gv"))).where("__before_tie = 0").select("__gv", "__n")
    before = ties.join(_before_values(counts, ascending, value_slice_width), "__gv").select(
        "__gv", "__ids", (F.col("__before") + F.col("__before_tie")).alias("__before"))
    within = Window.partitionBy("__gv", "__ids").orderBy(F.col(tie_breaker).asc_nulls_last())
    ranked = keyed.withColumn("__tie_pos", F.row_number().over(within)).join(before, ["__gv", "__ids"])
    return (ranked.where(F.col(tie_breaker).isNotNull())
            .withColumn(rank_col, (F.col("__before") + F.col("__tie_pos")).cast("int"))
            .drop("__gv", "__ids", "__before", "__tie_pos"))
