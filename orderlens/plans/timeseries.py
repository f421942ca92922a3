"""Monthly time series: running totals, rolling sums and means, period-over-period growth.

All windows run over monthly rows (one per country or market and month), produced by an aggregation
first, so a window partition holds at most one row per month.  Expressions sharing a partition and
order share one shuffle and sort.

Two orders are offered over the monthly mart.  By default the market reports order a market's months
by year and then *month name* (April, August, December, February, ...), so their "previous" and
"three-month" figures are not chronological; ``month_order="calendar"`` and
:func:`market_trend_calendar` give the calendar-order reading.  Months without rows are absent, so
lags and frames step over gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from orderlens.functions import duck
from orderlens.functions.numeric import MONEY, money_sum, ratio2
from orderlens.operators.windows import difference, ordered, previous, rolling_mean2, rolling_sum, running_sum
from orderlens.sources.star import Star


def _zero():
    return F.lit(0).cast(MONEY)


def _country_months(star: Star) -> DataFrame:
    joined = star.joined("location", "date")
    return joined.groupBy("order_country", "year", "month", "month_name").agg(
        money_sum("sales").alias("monthly_revenue")
    )


def country_running_revenue(star: Star) -> DataFrame:
    """Monthly revenue per order country and its running total in calendar order (never reset)."""
    m = _country_months(star)
    w = ordered(["order_country"], ["year", "month"])
    return m.select(
        "order_country", F.col("year").alias("sales_year"), "month", "month_name", "monthly_revenue",
        running_sum("monthly_revenue", w, frame="rows").alias("running_market_revenue"),
    )


def country_mom_growth(star: Star, scale: int = 100) -> DataFrame:
    """Change from the country's previous month with rows, and growth (calendar order).

    Growth is ``scale * change / previous``: a percentage by default, a fraction with ``scale=1``.
    """
    m = _country_months(star)
    w = ordered(["order_country"], ["year", "month"])
    prev = previous("monthly_revenue", w)
    diff = difference(F.col("monthly_revenue"), prev)
    return m.select(
        F.col("order_country").alias("market"), F.col("year").alias("sales_year"), "month", "month_name",
        "monthly_revenue",
        prev.alias("previous_month_revenue"),
        diff.alias("revenue_difference"),
        ratio2(diff * scale, prev).alias("mom_growth_percentage"),
    )


def _market_order(month_order: str) -> WindowSpec:
    """A market's months by year, then month name (``"name"``, the default) or number (``"calendar"``)."""
    if month_order not in ("name", "calendar"):
        raise ValueError(f"unknown month order {month_order!r}")
    return ordered(["market"], ["year", "month_name" if month_order == "name" else "month"])


def market_rolling_revenue(mart: DataFrame, rows: int = 3, month_order: str = "name") -> DataFrame:
    """Rolling sum of the mart's revenue over ``rows`` rows in year, month-name order."""
    w = _market_order(month_order)
    return mart.select("year", "month_name", "market", rolling_sum("tot_revenue", w, rows).alias("rolling_revenue"))


def market_growth_kpi(mart: DataFrame, rows: int = 3, month_order: str = "name") -> DataFrame:
    """Previous value (0 when none), change, growth fraction and rolling sum, in month-name order."""
    w = _market_order(month_order)
    prev = previous("tot_revenue", w, default=_zero()).cast(MONEY)
    diff = difference(F.col("tot_revenue"), prev)
    return mart.select(
        "market", "year", "month_name", "tot_revenue",
        prev.alias("previous_month_revenue"),
        diff.alias("revenue_difference"),
        ratio2(diff, prev).alias("revenue_growth_rate"),
        rolling_sum("tot_revenue", w, rows).alias(f"{rows}_month_rolling_revenue"),
    )


def market_revenue_growth(mart: DataFrame, month_order: str = "name", fill_previous: bool = False) -> DataFrame:
    """Previous value (0 when none), change and growth fraction.

    The change is NULL on a market's first row by default; ``fill_previous=True``
    takes the missing previous value as 0 there too, so the first change equals the revenue.
    """
    w = _market_order(month_order)
    lagged = previous("tot_revenue", w)
    prev = F.coalesce(lagged, _zero()).cast(MONEY)
    diff = difference(F.col("tot_revenue"), prev if fill_previous else lagged)
    return mart.select(
        "market", "year", "month_name", "tot_revenue",
        prev.alias("previous_month_revenue"),
        diff.alias("revenue_difference"),
        ratio2(diff, prev).alias("growth_rate"),
    )


def market_running_revenue(mart: DataFrame, month_order: str = "name") -> DataFrame:
    """Running revenue per market in month-name order."""
    w = _market_order(month_order)
    return mart.select(
        "market", "year", "month_name", F.col("tot_revenue").alias("revenue"),
        running_sum("tot_revenue", w, frame="rows").alias("running_market_revenue"),
    )


def market_rolling_kpi(mart: DataFrame, rows: int = 3, month_order: str = "name") -> DataFrame:
    """Revenue beside its rolling sum; ``month`` holds the month name."""
    w = _market_order(month_order)
    return mart.select(
        "market", "year", F.col("month_name").alias("month"), F.col("tot_revenue").alias("revenue"),
        rolling_sum("tot_revenue", w, rows).alias(f"{rows}_month_rolling_revenue"),
    )


def market_moving_average(mart: DataFrame, rows: int = 3, month_order: str = "name") -> DataFrame:
    """Revenue beside the exact mean of its trailing ``rows`` rows, rounded to cents."""
    w = _market_order(month_order)
    return mart.select(
        "market", "year", F.col("month_name").alias("month"), F.col("tot_revenue").alias("revenue"),
        rolling_mean2("tot_revenue", w, rows).alias(f"{rows}_month_moving_avg"),
    )


def market_trend_dashboard(mart: DataFrame, month_order: str = "name", rows: int | None = None) -> DataFrame:
    """Growth fraction, running total and mean revenue, in month-name order by default.

    The mean is cumulative by default (``rows=None``); ``rows=3`` gives a trailing
    three-row mean instead.
    """
    w = _market_order(month_order)
    prev = previous("tot_revenue", w, default=_zero())
    return mart.select(
        "market", "year", F.col("month_name").alias("month"), F.col("tot_revenue").alias("revenue"),
        ratio2(F.col("tot_revenue") - prev, prev).alias("growth_rate"),
        running_sum("tot_revenue", w, frame="rows").alias("running_total"),
        rolling_mean2("tot_revenue", w, rows=rows).alias("moving_average"),
    )


def market_trend_calendar(mart: DataFrame, rows: int = 3) -> DataFrame:
    """Previous month, change, growth, rolling and running revenue in true calendar order."""
    w = _market_order("calendar")
    prev = previous("tot_revenue", w)
    diff = difference(F.col("tot_revenue"), prev)
    return mart.select(
        "market", "year", "month", "month_name", "tot_revenue",
        prev.alias("previous_month_revenue"),
        diff.alias("revenue_difference"),
        ratio2(diff, prev).alias("growth_rate"),
        rolling_sum("tot_revenue", w, rows).alias("rolling_3_revenue"),
        running_sum("tot_revenue", w, frame="rows").alias("running_total"),
    )


def _seasonal_rule(cutoff: Column) -> tuple[Column, Column, list[Column]]:
    """Forecast of month ``cutoff + 1`` from the rows up to ``cutoff`` (calendar index), with its method.

    Returns the forecast, the method label and the rule's three inputs; to be used in an aggregation
    over one market's monthly rows.
    """
    idx, rev = F.col("idx"), F.col("tot_revenue")
    target = cutoff + 1
    upto = idx <= cutoff

    def within(cond: Column) -> Column:
        return F.when(upto & cond, rev)

    year_ago = F.max(within(idx == target - 12))
    last12 = F.sum(within(idx > target - 13))
    prior12 = F.sum(within((idx > target - 25) & (idx <= target - 13)))
    last3 = F.sum(within(idx > target - 4))
    n3 = F.count(within(idx > target - 4))
    seasonal = ratio2(year_ago.cast("decimal(20,2)") * last12.cast("decimal(20,2)"), prior12)
    use_seasonal = year_ago.isNotNull() & (F.coalesce(prior12, F.lit(0)) > 0)
    value = F.when(use_seasonal, seasonal).otherwise(ratio2(last3, n3))
    method = F.when(use_seasonal, "seasonal_yoy").otherwise("mean_last_3")
    return value, method, [year_ago, last12, prior12]


def market_revenue_forecast(mart: DataFrame) -> DataFrame:
    """Next month's revenue per market after the market's last month in the mart, with a backtest.

    The forecast is the same calendar month one year earlier, scaled by the year-over-year growth of
    the latest twelve months against the twelve before them.  Without a year-ago month or a prior
    year, it falls back to the mean of the latest three months.  ``method`` says which rule applied.
    Months are placed by calendar index, so gaps in the mart are gaps in time, not skipped rows.

    The backtest applies the same rule as if the market's last month were still unknown and compares
    it with that month's actual revenue (``backtest_abs_pct_error`` is the absolute error in percent
    of the actual), a quick check of how well the rule tracks each market.
    """
    idx = F.col("year") * 12 + F.col("month") - 1
    m = mart.select("market", idx.alias("idx"), "tot_revenue")
    last = m.groupBy("market").agg(F.max("idx").alias("last_idx"))
    m = m.join(last, "market")
    last_idx = F.col("last_idx")
    value, method, (year_ago, last12, prior12) = _seasonal_rule(last_idx)
    back_value, _, _ = _seasonal_rule(last_idx - 1)
    actual = F.max(F.when(F.col("idx") == last_idx, F.col("tot_revenue")))
    agg = m.groupBy("market", "last_idx").agg(
        value.alias("forecast_revenue"),
        method.alias("method"),
        year_ago.cast(MONEY).alias("same_month_last_year"),
        last12.cast(MONEY).alias("last_12_months_revenue"),
        prior12.cast(MONEY).alias("prior_12_months_revenue"),
        back_value.alias("backtest_forecast"),
        actual.cast(MONEY).alias("backtest_actual"),
    )
    nxt = last_idx + 1
    error = ratio2(F.abs(F.col("backtest_forecast") - F.col("backtest_actual")) * 100, F.col("backtest_actual"))
    return agg.select(
        "market",
        F.floor(nxt / 12).cast("int").alias("forecast_year"),
        (nxt % 12 + 1).cast("int").alias("forecast_month"),
        "forecast_revenue", "method", "same_month_last_year", "last_12_months_revenue",
        "prior_12_months_revenue", "backtest_forecast", "backtest_actual",
        error.alias("backtest_abs_pct_error"),
    )


# DuckDB statements of the same results, used by the tests.

_COUNTRY_MONTHS = """
SELECT l.order_country, d.year, d.month, d.month_name, CAST(sum(f.sales) AS DECIMAL(28,2)) AS r
FROM fact_order_item f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY ALL
"""

COUNTRY_RUNNING_REVENUE_SQL = f"""
SELECT order_country, year AS sales_year, month, month_name, r AS monthly_revenue,
       CAST(sum(r) OVER (PARTITION BY order_country ORDER BY year, month
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_market_revenue
FROM ({_COUNTRY_MONTHS})
"""

COUNTRY_MOM_GROWTH_SQL = f"""
SELECT order_country AS market, year AS sales_year, month, month_name, r AS monthly_revenue, p AS previous_month_revenue,
       CAST(r - p AS DECIMAL(29,2)) AS revenue_difference,
       {duck.ratio2('100 * (r - p)', 'p', den_scale=2)} AS mom_growth_percentage
FROM (SELECT *, lag(r) OVER (PARTITION BY order_country ORDER BY year, month) AS p FROM ({_COUNTRY_MONTHS}))
"""

_MART = """
SELECT d.year, d.month, d.month_name, l.market, CAST(sum(f.sales) AS DECIMAL(28,2)) AS tot_revenue
FROM fact_order_item f
JOIN dim_order_location l ON f.order_location_key = l.order_location_key
JOIN dim_date d ON f.order_date_key = d.date_key
GROUP BY ALL
"""

_W = "OVER (PARTITION BY market ORDER BY year, month_name"
_ROLL3 = f"CAST(sum(tot_revenue) {_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))"
_RUN = f"CAST(sum(tot_revenue) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2))"

MARKET_ROLLING_REVENUE_SQL = f"""
SELECT year, month_name, market, {_ROLL3} AS rolling_revenue FROM ({_MART})
"""

MARKET_GROWTH_KPI_SQL = f"""
SELECT market, year, month_name, tot_revenue, p AS previous_month_revenue,
       CAST(tot_revenue - p AS DECIMAL(29,2)) AS revenue_difference,
       {duck.ratio2('tot_revenue - p', 'p', den_scale=2)} AS revenue_growth_rate,
       r3 AS "3_month_rolling_revenue"
FROM (SELECT *, CAST(coalesce(lag(tot_revenue) {_W}), 0) AS DECIMAL(28,2)) AS p, {_ROLL3} AS r3 FROM ({_MART}))
"""

MARKET_REVENUE_GROWTH_SQL = f"""
SELECT market, year, month_name, tot_revenue, CAST(coalesce(l, 0) AS DECIMAL(28,2)) AS previous_month_revenue,
       CAST(tot_revenue - l AS DECIMAL(29,2)) AS revenue_difference,
       {duck.ratio2('tot_revenue - l', 'coalesce(l, 0)', den_scale=2)} AS growth_rate
FROM (SELECT *, lag(tot_revenue) {_W}) AS l FROM ({_MART}))
"""

MARKET_RUNNING_REVENUE_SQL = f"""
SELECT market, year, month_name, tot_revenue AS revenue, {_RUN} AS running_market_revenue FROM ({_MART})
"""

MARKET_ROLLING_KPI_SQL = f"""
SELECT market, year, month_name AS month, tot_revenue AS revenue, {_ROLL3} AS "3_month_rolling_revenue"
FROM ({_MART})
"""

MARKET_MOVING_AVERAGE_SQL = f"""
SELECT market, year, month, revenue, {duck.ratio2('s', 'n')} AS "3_month_moving_avg" FROM (
  SELECT market, year, month_name AS month, tot_revenue AS revenue,
         sum(tot_revenue) {_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s,
         count(tot_revenue) {_W} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
  FROM ({_MART}))
"""

MARKET_TREND_DASHBOARD_SQL = f"""
SELECT market, year, month, revenue, {duck.ratio2('revenue - p', 'p', den_scale=2)} AS growth_rate, running_total,
       {duck.ratio2('s', 'n')} AS moving_average FROM (
  SELECT market, year, month_name AS month, tot_revenue AS revenue,
         coalesce(lag(tot_revenue) {_W}), 0) AS p,
         {_RUN} AS running_total,
         sum(tot_revenue) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         count(tot_revenue) {_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM ({_MART}))
"""

_WC = "OVER (PARTITION BY market ORDER BY year, month"

MARKET_TREND_CALENDAR_SQL = f"""
SELECT market, year, month, month_name, tot_revenue, p AS previous_month_revenue,
       CAST(tot_revenue - p AS DECIMAL(29,2)) AS revenue_difference,
       {duck.ratio2('tot_revenue - p', 'p', den_scale=2)} AS growth_rate,
       CAST(sum(tot_revenue) {_WC} ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS rolling_3_revenue,
       CAST(sum(tot_revenue) {_WC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS running_total
FROM (SELECT *, lag(tot_revenue) {_WC}) AS p FROM ({_MART}))
"""
