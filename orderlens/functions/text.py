"""Text expressions: the delivery-status tests and display formatting of money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The delivery status value that means an item arrived late, as stored.
LATE_STATUS = "Late delivery"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def late_any_case(status: Column | str = "delivery_status") -> Column:
    """Status equals ``late delivery`` when case is ignored; no trimming, NULL stays NULL."""
    return F.lower(_col(status)) == LATE_STATUS.lower()


def late_exact(status: Column | str = "delivery_status") -> Column:
    """Status is exactly ``Late delivery``."""
    return _col(status) == LATE_STATUS


def format_money(value: Column | str) -> Column:
    """Money as display text: ``1234.50 -> '1,234.5'``, ``1200.00 -> '1,200.'``, ``0.50 -> '.5'``.

    Thousands separators on the integer part, trailing zeros of the fraction dropped (the point
    stays), no leading zero before the point, a leading minus for negative values, and no upper
    bound on the number of digits.  NULL gives NULL.
    """
    v = _col(value)
    digits = F.format_number(F.abs(v), 2)
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.regexp_replace(digits, "^0\\.", ".")
    return F.when(v.isNull(), F.lit(None)).otherwise(
        F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), digits)
    )
