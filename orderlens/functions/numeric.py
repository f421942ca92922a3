"""Exact money arithmetic as Spark column expressions.

Spark divides decimals to at most six fractional digits when the operands are wide, so rounding a
quotient to cents afterwards can round twice (0.0049996 -> 0.005000 -> 0.01).  :func:`ratio2` avoids
that by computing the rounded result with one exact integral division:

    round_half_away(100 * n / d) = floor((200 * |n| + |d|) / (2 * |d|)), with the sign of n * d.

The remainder is taken off first, so that the decimal quotient is whole and needs no rounding.  (Spark's
``div`` would return a long, which wraps for large quotients.)  Everything stays inside whole-stage code
generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Output type of every summed or derived money value.
MONEY = T.DecimalType(28, 2)
#: Output type of a difference of two money values.
MONEY_DIFF = T.DecimalType(29, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio2(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` exactly, rounded to two places with halves away from zero.

    NULL when either side is NULL or the denominator is zero.  Works for decimal and integral inputs.
    """
    n = _col(numerator)
    d = _col(denominator)
    safe_d = F.when(d != 0, d)
    two_hundred = F.lit(Decimal(200)).cast(T.DecimalType(3, 0))
    dividend, divisor = F.abs(n) * two_hundred + F.abs(safe_d), F.abs(safe_d) * 2
    whole = T.DecimalType(30, 0)
    hundredths = ((dividend - dividend % divisor).cast(T.DecimalType(38, 4)) / divisor.cast(T.DecimalType(38, 4))).cast(whole)
    signed = F.when((n < 0) != (safe_d < 0), -hundredths).otherwise(hundredths)
    return (signed.cast(whole) / F.lit(100)).cast(MONEY)


def round2(value: Column | str) -> Column:
    """Round to two places, halves away from zero (Spark's ``round`` on decimals), as money."""
    return F.round(_col(value), 2).cast(MONEY)


def money_sum(value: Column | str) -> Column:
    """Sum of the non-NULL values as ``decimal(28,2)``; NULL when every value is NULL."""
    return F.sum(_col(value)).cast(MONEY)


def exact_mean2(value: Column | str) -> Column:
    """Exact mean of the non-NULL values, rounded to cents; NULL when there are none."""
    v = _col(value)
    return ratio2(F.sum(v), F.count(v))


def amount(value: float | int | str | Decimal) -> Column:
    """A literal money or threshold value as an exact decimal (never a floating-point literal).

    Comparing a decimal column with a decimal literal keeps the comparison exact and lets Spark push
    it into the Parquet scan.
    """
    return F.lit(Decimal(str(value)))
