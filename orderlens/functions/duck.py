"""Builders of DuckDB SQL text used by the analyses' DuckDB statements.

Every analysis module carries DuckDB SQL that states its result independently of Spark; the tests run
that SQL over the same Parquet tables and compare.  DuckDB's decimal ``avg`` and ``/`` return DOUBLE,
so exact cent rounding is written here as integer arithmetic on HUGEINT values.
"""

from __future__ import annotations


def ratio2(numerator: str, denominator: str, num_scale: int = 2, den_scale: int = 0) -> str:
    """SQL for ``numerator / denominator`` rounded to cents, halves away from zero, as DECIMAL(28,2).

    ``num_scale`` and ``den_scale`` are the decimal scales of the operands (0 for integers).  NULL when
    either operand is NULL or the denominator is zero.
    """
    n = f"CAST(({numerator}) * {10 ** num_scale} AS HUGEINT)"
    d = f"CAST(({denominator}) * {10 ** den_scale} AS HUGEINT)"
    num = f"(200 * abs({n}) * {10 ** den_scale} + abs({d}) * {10 ** num_scale})"
    den = f"(2 * abs({d}) * {10 ** num_scale})"
    h = f"({num} // {den})"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{h} ELSE {h} END)"
    return (
        f"(CASE WHEN ({denominator}) = 0 THEN NULL "
        f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) END)"
    )


def round2(value: str) -> str:
    """SQL rounding a decimal to cents (DuckDB rounds decimals half away from zero)."""
    return f"CAST(round({value}, 2) AS DECIMAL(28,2))"


def money(value: str) -> str:
    """SQL casting a money value to DECIMAL(28,2)."""
    return f"CAST({value} AS DECIMAL(28,2))"


def format_money(value: str) -> str:
    """SQL for the display text of :func:`orderlens.functions.text.format_money`."""
    digits = f"regexp_replace(regexp_replace(format('{{:,.2f}}', abs({value})), '0+$', ''), '^0\\.', '.')"
    return f"(CASE WHEN {value} IS NULL THEN NULL ELSE (CASE WHEN {value} < 0 THEN '-' ELSE '' END) || {digits} END)"
