"""Approximate aggregates within their stated error, the forecast against a brute-force version,
the late-flag model on held-out rows, and the integrity report's laws."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb
import pytest

from orderlens import jobs
from orderlens.plans import risk_model, timeseries
from orderlens.plans.mart import monthly_market_revenue_frame
from orderlens.sources.star import Star
from tests.compare import duck_rows


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_five_percent(spark, folder_name, sf_mid, odd_dir):
    folder = sf_mid if folder_name == "sf0.01" else odd_dir
    got = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_distinct_customers_by_market_month(spark, folder).collect()}
    _, exact = duck_rows(folder, """
        SELECT l.market, d.year, d.month, count(DISTINCT f.customer_key)
        FROM fact_order_item f JOIN dim_order_location l USING (order_location_key)
        JOIN dim_date d ON f.order_date_key = d.date_key GROUP BY ALL""")
    assert len(got) == len(exact)
    for market, year, month, n in exact:
        estimate = got[(market, year, month)]
        assert abs(estimate - n) <= 0.05 * n, (market, year, month, estimate, n)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = {r["market"]: r for r in jobs.approx_order_value_quantiles(spark, sf_mid).collect()}
    _, totals = duck_rows(sf_mid, """
        SELECT l.market, sum(f.sales) AS t
        FROM fact_order_item f JOIN dim_order_location l USING (order_location_key)
        GROUP BY l.market, f.order_id HAVING sum(f.sales) IS NOT NULL""")
    by_market = defaultdict(list)
    for market, t in totals:
        by_market[market].append(t)
    assert set(got) == set(by_market)
    for market, values in by_market.items():
        values.sort()
        n = len(values)
        assert got[market]["order_count"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[market][col]
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            target = q * n
            assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1, (market, col, v)


def _half_up(value):
    return None if value is None else value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def _rule(series, cutoff):
    target = cutoff + 1
    known = {i: v for i, v in series.items() if i <= cutoff}
    year_ago = known.get(target - 12)
    last12 = [v for i, v in known.items() if i >= target - 12 and v is not None]
    prior12 = [v for i, v in known.items() if target - 24 <= i <= target - 13 and v is not None]
    last3 = [v for i, v in known.items() if i >= target - 3 and v is not None]
    with localcontext() as ctx:
        ctx.prec = 60
        if year_ago is not None and prior12 and sum(prior12) > 0:
            return _half_up(year_ago * sum(last12) / sum(prior12)), "seasonal_yoy"
        return _half_up(sum(last3) / len(last3)) if last3 else None, "mean_last_3"


def _brute_force_forecast(rows):
    by_market = defaultdict(dict)
    for year, month, market, revenue in rows:
        by_market[market][year * 12 + month - 1] = revenue
    out = {}
    for market, series in by_market.items():
        last = max(series)
        value, method = _rule(series, last)
        backtest, _ = _rule(series, last - 1)
        actual = series[last]
        error = None
        if backtest is not None and actual not in (None, 0):
            with localcontext() as ctx:
                ctx.prec = 60
                error = _half_up(abs(backtest - actual) * 100 / actual)
        out[market] = ((last + 1) // 12, (last + 1) % 12 + 1, value, method, backtest, actual, error)
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_forecast_matches_brute_force(spark, folder_name, sf_mid, odd_dir):
    folder = sf_mid if folder_name == "sf0.01" else odd_dir
    star = Star.load(spark, folder)
    mart = monthly_market_revenue_frame(star)
    rows = [(r["year"], r["month"], r["market"], r["tot_revenue"]) for r in mart.collect()]
    want = _brute_force_forecast(rows)
    got = {r["market"]: (r["forecast_year"], r["forecast_month"], r["forecast_revenue"], r["method"],
                         r["backtest_forecast"], r["backtest_actual"], r["backtest_abs_pct_error"])
           for r in timeseries.market_revenue_forecast(mart).collect()}
    assert got == want


def test_late_model_beats_auc_threshold_on_held_out_year(spark, sf_mid):
    star = Star.load(spark, sf_mid)
    scores = risk_model.late_delivery_risk_model(star).cache()
    n_2024 = duckdb.connect().execute(
        f"SELECT count(*) FROM (SELECT DISTINCT order_item_id, loaded_at "
        f"FROM read_parquet('{sf_mid}/fact_order_item.parquet') WHERE order_date_key >= 20240101)"
    ).fetchall()[0][0]
    assert scores.count() == n_2024
    assert scores.where("late_probability < 0 OR late_probability > 1 OR late_probability IS NULL").count() == 0
    assert risk_model.holdout_auc(scores, star) >= 0.70


def test_integrity_report_laws(spark, odd_dir):
    report = {r["dimension"]: r for r in jobs.star_integrity_checks(spark, odd_dir).collect()}
    assert list(sorted(report)) == sorted(["customer", "product", "order_location", "shipment", "date"])
    for r in report.values():
        assert r["matched_rows"] + r["null_key_rows"] + r["orphan_rows"] == r["fact_rows"]
    assert report["product"]["matched_rows"] == jobs.product_join_count(spark, odd_dir).first()[0]
