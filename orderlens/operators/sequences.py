"""Per-entity sequences over fact rows without one task per entity.

A customer's items ordered by date form a long sequence when the customer is large (a wholesale
customer may hold a large share of all rows).  A window partitioned by customer would put that whole
sequence in one task.  The helpers here cut a sequence into pieces whose size has a fixed bound and
connect the pieces through small tables:

* the running total sums per (customer, day) first and runs over at most one row per day;
* the previous item is looked up inside *slices* - (customer, day, item-id range of fixed width) - so
  a slice holds at most ``slice_width`` item ids; the first item of a slice takes the last item of the
  previous slice of the same day (a window over the day's slices), and the first slice of a day takes
  the last item of the customer's previous day (a window over the customer's days).

The group is carried as a one-field struct, which is never NULL and compares NULL customers as equal,
so windows and joins share one hash partitioning and the item rows are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.joins import attach

#: Item ids per slice of a customer's day.
SLICE_WIDTH = 65536


def running_total_by_segment(
    df: DataFrame, group_col: str, segment_col: str, value_col: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: sum of ``value_col`` over the group's rows whose segment is <= this row's.

    Rows of one segment share the value (SQL's default RANGE frame over the segment column).  NULL
    values are skipped; the result is NULL while only NULLs have been seen.
    """
    seg = df.groupBy(group_col, segment_col).agg(F.sum(value_col).alias("__seg_sum"))
    w = Window.partitionBy(group_col).orderBy(segment_col).rowsBetween(Window.unboundedPreceding, 0)
    seg = seg.withColumn(out_col, F.sum("__seg_sum").over(w)).drop("__seg_sum")
    return attach(df, seg, [group_col, segment_col])


def previous_in_sequence(
    df: DataFrame,
    group_col: str,
    segment_col: str,
    order_within: Sequence[str],
    value_col: str,
    out_col: str,
    slice_width: int = SLICE_WIDTH,
) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the preceding row within the group.

    Rows are ordered by ``segment_col`` and then ``order_within``, whose first column must be an
    integral id; the segment and that id must not be NULL (the group may be).  The group's first row
    gets NULL.
    """
    first = order_within[0]
    rows = df.withColumn("__g", F.struct(group_col)).withColumn(
        "__slice", F.floor(F.col(first) / F.lit(slice_width))
    )
    slice_keys = ["__g", segment_col, "__slice"]
    inside = Window.partitionBy(*slice_keys).orderBy(*order_within)
    rows = rows.withColumn("__pos", F.row_number().over(inside)).withColumn("__lag", F.lag(value_col).over(inside))

    order_struct: Column = F.struct(*order_within)
    slices = rows.groupBy(*slice_keys).agg(F.max_by(value_col, order_struct).alias("__slice_last"))
    day = Window.partitionBy("__g", segment_col).orderBy(F.col("__slice").asc_nulls_first())
    slices = slices.withColumn("__slice_pos", F.row_number().over(day)).withColumn(
        "__prev_slice_last", F.lag("__slice_last").over(day)
    )
    days = slices.groupBy("__g", segment_col).agg(F.max_by("__slice_last", F.col("__slice")).alias("__day_last"))
    across = Window.partitionBy("__g").orderBy(segment_col)
    days = days.withColumn("__prev_day_last", F.lag("__day_last").over(across)).drop("__day_last")
    slices = slices.join(days, ["__g", segment_col]).select(
        *slice_keys,
        F.when(F.col("__slice_pos") == 1, F.col("__prev_day_last")).otherwise(F.col("__prev_slice_last"))
        .alias("__prev_slice"),
    )
    out = rows.join(slices, slice_keys)
    return out.withColumn(
        out_col, F.when(F.col("__pos") == 1, F.col("__prev_slice")).otherwise(F.col("__lag"))
    ).drop("__g", "__slice", "__pos", "__lag", "__prev_slice")
