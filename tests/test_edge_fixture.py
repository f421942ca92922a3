"""Hand-computed answers on a nine-row star schema built by the test.

The rows are made up for the test.  They put values exactly on the thresholds, NULLs in sales,
status, flag and product, a product key missing from its dimension, ties between orders and products,
a missing month, a zero revenue month and an order spanning two products.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.sources.schemas import TABLES

D = Decimal

FACT_ROWS = [
    # item, order, customer, product, location, shipment, date, sales, qty, days, status, risk
    (1, 100, 1, 1, 1, 1, 20200110, D("1000.00"), 1, 5, "Late delivery", True),
    (2, 100, 1, 2, 1, 1, 20200110, D("500.00"), 2, 5, "Late delivery", True),
    (3, 101, 1, 1, 1, 2, 20200205, D("500.00"), 1, 1, "LATE DELIVERY", True),
    (4, 102, 2, 2, 2, 1, 20200420, D("2500.00"), 5, 4, "Shipping on time", True),
    (5, 103, 2, 3, 2, 2, 20200421, D("2500.00"), 5, 4, "Shipping on time", None),
    (6, 104, 3, 1, 3, 1, 20201231, D("0.00"), 1, 2, "Advance shipping", False),
    (7, 105, 3, 1, 3, 1, 20210101, D("1.00"), 1, 2, None, False),
    (8, 105, 3, 2, 3, 1, 20210101, D("1.01"), 1, 2, None, False),
    (9, 106, 3, 99, 3, 1, 20210102, None, 1, 2, "Advance shipping", False),
]


def _fact(rows):
    loaded = dt.datetime(2021, 6, 1)
    return [
        (item, order, cust, prod, loc, ship, date, sales, qty, D("0.00"), days, status, risk, loaded)
        for (item, order, cust, prod, loc, ship, date, sales, qty, days, status, risk) in rows
    ]


def _dates():
    keys = sorted({r[6] for r in FACT_ROWS})
    out = []
    for k in keys:
        day = dt.date(k // 10000, k // 100 % 100, k % 100)
        out.append((k, day, day.year, day.month, day.strftime("%B")))
    return out


def _write(spark, folder, fact_rows):
    tables = {
        "fact_order_item": _fact(fact_rows),
        "dim_customer": [(1, "Ana", "Lee", "Consumer"), (2, "Ben", "Ode", "Consumer"),
                         (3, "Cy", "Park", "Corporate"), (4, "Di", "Ro", "Corporate")],
        "dim_product": [(1, "Boots", 10, D("10.00")), (2, "Tent", 20, D("20.00")), (3, "Boots", 20, D("30.00"))],
        "dim_order_location": [(1, "Europe", "France", "Paris"), (2, "Europe", "Spain", "Madrid"),
                               (3, "LATAM", "Peru", "Lima")],
        "dim_shipment": [(1, "Standard Class", 4), (2, "First Class", 2)],
        "dim_date": _dates(),
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )


@pytest.fixture(scope="module")
def edge(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-edge-")
    _write(spark, folder, FACT_ROWS)
    return folder


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_strict_and_inclusive_bounds(spark, edge):
    assert sorted(r[0] for r in rows(jobs.high_value_items(spark, edge), "order_item_id")) == [1, 4, 5]
    counts = dict(rows(jobs.item_sales_band_counts(spark, edge), "category_sales", "count"))
    assert counts == {"high": 3, "medium": 2, "low": 4}
    segments = dict(rows(jobs.customer_value_segments(spark, edge), "customer_category", "category_count"))
    assert segments == {"Medium value": 2, "low value": 1}


def test_nulls_in_aggregates(spark, edge):
    assert jobs.total_sales(spark, edge).first()[0] == D("7002.01")
    assert jobs.average_order_value(spark, edge).first()[0] == D("1167.00")
    assert jobs.order_item_count(spark, edge).first()[0] == 9
    assert jobs.product_join_count(spark, edge).first()[0] == 8


def test_null_order(spark, edge):
    top = [r[0] for r in jobs.top_item_sales(spark, edge).collect()]
    assert top[0] is None
    bottom = [r[0] for r in jobs.bottom_item_sales(spark, edge).collect()]
    assert bottom == [D("0.00"), D("1.00"), D("1.01"), D("500.00"), D("500.00")]


def test_half_cent_rounds_away_from_zero(spark, edge):
    means = dict(rows(jobs.lowest_avg_item_sales_orders(spark, edge), "order_id", "average_sales"))
    assert means[105] == D("1.01")


def test_three_meanings_of_late(spark, edge):
    rec = jobs.late_definition_reconciliation(spark, edge).agg(
        F.sum("late_by_status_any_case"), F.sum("late_by_status_exact"), F.sum("late_by_flag")
    ).first()
    assert tuple(rec) == (3, 2, 4)


def test_risk_boundary(spark, edge):
    risk = {r[0]: (r[1], r[2]) for r in jobs.status_shipping_risk(spark, edge).collect()}
    assert risk["Shipping on time"] == (D("4.00"), "Safe")


def test_same_day_rows_share_running_total(spark, edge):
    running = [r[1] for r in jobs.customer_running_sales(spark, edge).collect() if r[0] == 1]
    assert sorted(running) == [D("1500.00"), D("1500.00"), D("2000.00")]


def test_previous_item_crosses_days(spark, edge):
    prev = {(r["order_id"], r["sales"]): r["previous_sales"] for r in jobs.customer_previous_sale(spark, edge).collect()
            if r["customer_key"] == 1}
    assert prev[(100, D("1000.00"))] is None
    assert prev[(100, D("500.00"))] == D("1000.00")
    assert prev[(101, D("500.00"))] == D("500.00")


def test_ties(spark, edge):
    ranks = {r[1]: r[3] for r in jobs.customer_order_ranks(spark, edge).collect() if r[0] == 2}
    assert ranks == {102: 1, 103: 1}
    numbers = sorted(r[3] for r in jobs.customer_order_row_numbers(spark, edge).collect() if r[0] == 2)
    assert numbers == [1, 2]
    kpi = {(r["market"], r["month_name"]): r for r in jobs.monthly_product_kpi(spark, edge).collect()}
    april = kpi[("Europe", "April")]
    assert april["top_product_revenue"] == D("2500.00") and april["top_product_name"] in ("Boots", "Tent")


def test_month_name_and_calendar_order(spark, edge):
    europe = [(r["month_name"], r["running_market_revenue"]) for r in jobs.market_running_revenue(spark, edge).collect()
              if r["market"] == "Europe"]
    assert dict(europe) == {"April": D("5000.00"), "February": D("5500.00"), "January": D("7000.00")}
    cal = {(r["market"], r["month"]): r for r in jobs.market_trend_calendar(spark, edge).collect()}
    assert cal[("Europe", 1)]["running_total"] == D("1500.00")
    assert cal[("Europe", 2)]["running_total"] == D("2000.00")
    assert cal[("Europe", 4)]["running_total"] == D("7000.00")
    assert cal[("Europe", 4)]["previous_month_revenue"] == D("500.00")
    assert cal[("LATAM", 1)]["growth_rate"] is None


def test_double_counting_and_mixed_grain(spark, edge):
    product = {(r["market"], r["year"], r["month_name"]): r["total_orders"]
               for r in jobs.monthly_product_kpi(spark, edge).collect()}
    assert product[("Europe", 2020, "January")] == 2
    mart = {(r["market"], r["year"], r["month"]): r["tot_orders"] for r in jobs.monthly_market_revenue(spark, edge).collect()}
    assert mart[("Europe", 2020, 1)] == 1
    ship = {(r["market"], r["year"], r["month_name"]): r for r in jobs.monthly_shipping_kpi(spark, edge).collect()}
    jan = ship[("Europe", 2020, "January")]
    assert (jan["avg_shipping_days"], jan["late_delivery_rate"]) == (D("10.00"), D("2.00"))


def test_rounded_and_exact_late_share_disagree(spark):
    # 1,000 made-up two-day items in one mode, 302 of them flagged: share 0.302 rounds to 0.30.
    folder = tempfile.mkdtemp(prefix="orderlens-share-")
    fact = [(i, 1000 + i, 1, 1, 1, 1, 20200110, D("10.00"), 1, 2, "Shipping on time", i <= 302)
            for i in range(1, 1001)]
    _write(spark, folder, fact)
    rounded = jobs.delivery_risk_rounded_rate(spark, folder).first()
    exact = jobs.delivery_risk_exact_rate(spark, folder).first()
    assert rounded["late_delivery_rate"] == D("0.30")
    assert rounded["risk_flag"] == "Safe" and exact["risk_flag"] == "Risky"


def test_empty_fact(spark):
    folder = tempfile.mkdtemp(prefix="orderlens-empty-")
    _write(spark, folder, [])
    assert jobs.total_sales(spark, folder).collect()[0][0] is None
    assert jobs.order_item_count(spark, folder).first()[0] == 0
    assert jobs.revenue_by_status(spark, folder).count() == 0
    assert jobs.monthly_market_revenue(spark, folder).count() == 0


def test_other_readings(spark, edge):
    from orderlens.plans import mart, rankings, timeseries
    from orderlens.sources.star import Star

    star = Star.load(spark, edge)
    monthly = mart.monthly_market_revenue_frame(star)
    calendar = {(r["market"], r["month_name"]): r["running_market_revenue"]
                for r in timeseries.market_running_revenue(monthly, month_order="calendar").collect()}
    assert calendar[("Europe", "January")] == D("1500.00")
    assert calendar[("Europe", "February")] == D("2000.00")
    assert calendar[("Europe", "April")] == D("7000.00")
    filled = {(r["market"], r["month_name"]): r["revenue_difference"]
              for r in timeseries.market_revenue_growth(monthly, fill_previous=True).collect()}
    assert filled[("Europe", "April")] == D("5000.00")
    largest = rankings.customer_smallest_orders(star, n=1, descending=True)
    # Order 106 has only a NULL sale, so its NULL total ranks first in descending order.
    assert {(r["customer_key"], r["order_id"]) for r in largest.collect()} == {(1, 100), (2, 102), (2, 103), (3, 106)}
    fraction = {(r["market"], r["month"]): r["mom_growth_percentage"]
                for r in timeseries.country_mom_growth(star, scale=1).collect()}
    assert fraction[("France", 2)] == D("-0.67")


def test_product_readings(spark, edge):
    from orderlens.plans import dashboards, orders
    from orderlens.sources.star import Star

    star = Star.load(spark, edge)
    distinct = {(r["market"], r["year"], r["month_name"]): r["total_orders"]
                for r in dashboards.monthly_product_kpi(star, distinct_orders=True).collect()}
    assert distinct[("Europe", 2020, "January")] == 1
    means = {r["product_key"]: r["average_quantity"] for r in orders.top_products_by_quantity(star, measure="mean").collect()}
    # Product 2 sold 2 and 5 units on two rows, plus 1 unit on a third row: mean 8 / 3.
    assert means[2] == D("2.67")
