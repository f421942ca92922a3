"""Exact cent division and money text against plain-Python brute force."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal, localcontext

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.numeric import ratio2
from orderlens.functions.text import format_money

cents = st.integers(min_value=-10**14, max_value=10**14)


def _expected_ratio(n: Decimal, d: Decimal) -> Decimal | None:
    if d == 0:
        return None
    with localcontext() as ctx:
        ctx.prec = 60
        exact = n * 100 / d
        hundredths = exact.copy_abs().to_integral_value(rounding=ROUND_HALF_UP)
        value = (hundredths / 100).quantize(Decimal("0.01"))
    return -value if exact < 0 else value


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(cents, st.integers(min_value=-10**6, max_value=10**6)), min_size=1, max_size=40))
def test_ratio2_matches_exact_rounding(spark, pairs):
    rows = [(Decimal(n) / 100, d) for n, d in pairs]
    schema = T.StructType([T.StructField("n", T.DecimalType(28, 2)), T.StructField("d", T.LongType())])
    df = spark.createDataFrame(rows, schema)
    got = [r[0] for r in df.select(ratio2(F.col("n"), F.col("d"))).collect()]
    want = [_expected_ratio(n, Decimal(d)) for n, d in rows]
    assert got == want


def test_ratio2_handles_money_over_money_and_nulls(spark):
    schema = "n decimal(28,2), d decimal(28,2)"
    data = [(Decimal("606.27"), Decimal("20.23")), (Decimal("-1.00"), Decimal("3.00")), (None, Decimal("1.00")),
            (Decimal("1.00"), None), (Decimal("5.00"), Decimal("0.00")), (Decimal("0.00"), Decimal("-7.00")),
            (Decimal("0.01"), Decimal("200.00"))]
    got = [r[0] for r in spark.createDataFrame(data, schema).select(ratio2("n", "d")).collect()]
    assert got == [Decimal("29.97"), Decimal("-0.33"), None, None, None, Decimal("0.00"), Decimal("0.00")]


def test_ratio2_rounds_half_away_from_zero(spark):
    data = [(Decimal("2.01"), 2), (Decimal("-2.01"), 2), (Decimal("0.01"), 2), (Decimal("0.05"), 10)]
    got = [r[0] for r in spark.createDataFrame(data, "n decimal(28,2), d long").select(ratio2("n", "d")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.01"), Decimal("0.01")]


def test_format_money(spark):
    data = [(Decimal("1234.50"),), (Decimal("1200.00"),), (Decimal("0.50"),), (Decimal("1234567890123.45"),),
            (Decimal("-9876.54"),), (Decimal("-0.05"),), (None,), (Decimal("7.00"),)]
    got = [r[0] for r in spark.createDataFrame(data, "v decimal(28,2)").select(format_money("v")).collect()]
    assert got == ["1,234.5", "1,200.", ".5", "1,234,567,890,123.45", "-9,876.54", "-.05", None, "7."]


def test_sizing_scales_with_input():
    from orderlens.session import sizing_conf

    small = sizing_conf(10 * 1024 * 1024)
    large = sizing_conf(100 * 1024 ** 4)
    assert int(small["spark.sql.shuffle.partitions"]) == 8
    assert int(large["spark.sql.shuffle.partitions"]) == 200_000
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 * 1024 * 1024)


def test_ratio2_of_large_quotients(spark):
    rows = [(Decimal("1000000000000000.00"), Decimal("0.01")), (Decimal("-1000000000000000.00"), Decimal("0.03"))]
    got = [r[0] for r in spark.createDataFrame(rows, "n decimal(28,2), d decimal(28,2)").select(ratio2("n", "d")).collect()]
    assert got == [Decimal(10) ** 17, Decimal("-33333333333333333.33")]
