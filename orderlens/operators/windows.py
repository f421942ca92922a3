"""Running, rolling and period-over-period measures over ordered rows.

These helpers return window expressions.  They are meant for pre-aggregated rows (one per market and
month, country and month, customer and day), never for raw fact rows, so a window partition stays
small no matter how many fact rows feed it.  Every expression built from the same partition and
order shares one shuffle and sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.functions.numeric import MONEY, MONEY_DIFF, ratio2


def ordered(partition_by: Sequence[str | Column], order_by: Sequence[str | Column]) -> WindowSpec:
    return Window.partitionBy(*partition_by).orderBy(*order_by)


def running_sum(value: str | Column, w: WindowSpec, frame: str = "range") -> Column:
    """Sum of ``value`` up to the current row.

    ``frame="range"`` is SQL's default frame: rows that tie on the order keys share one value.
    ``frame="rows"`` stops exactly at the current row.
    """
    v = F.col(value) if isinstance(value, str) else value
    if frame == "rows":
        w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(v).over(w).cast(MONEY)


def rolling_sum(value: str | Column, w: WindowSpec, rows: int = 3) -> Column:
    """Sum over the current row and the ``rows - 1`` rows before it (fewer at the start)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(v).over(w.rowsBetween(-(rows - 1), Window.currentRow)).cast(MONEY)


def rolling_mean2(value: str | Column, w: WindowSpec, rows: int | None = 3) -> Column:
    """Exact mean of the non-NULL values in a trailing frame, rounded to cents.

    ``rows=None`` makes the frame cumulative (everything up to the current row).
    """
    v = F.col(value) if isinstance(value, str) else value
    start = Window.unboundedPreceding if rows is None else -(rows - 1)
    frame = w.rowsBetween(start, Window.currentRow)
    return ratio2(F.sum(v).over(frame), F.count(v).over(frame))


def previous(value: str | Column, w: WindowSpec, default: Column | None = None) -> Column:
    """Value of the preceding row; ``default`` when there is none or it is NULL (if given)."""
    v = F.col(value) if isinstance(value, str) else value
    prev = F.lag(v).over(w)
    return prev if default is None else F.coalesce(prev, default)


def difference(current: Column, prior: Column) -> Column:
    """``current - prior`` as ``decimal(29,2)``; NULL when either is NULL."""
    return (current - prior).cast(MONEY_DIFF)
