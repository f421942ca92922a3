"""Column expressions shared by the analyses."""

from orderlens.functions.numeric import MONEY, MONEY_DIFF, exact_mean2, money_sum, ratio2, round2
from orderlens.functions.text import LATE_STATUS, format_money, late_any_case, late_exact

__all__ = [
    "LATE_STATUS",
    "MONEY",
    "MONEY_DIFF",
    "exact_mean2",
    "format_money",
    "late_any_case",
    "late_exact",
    "money_sum",
    "ratio2",
    "round2",
]
