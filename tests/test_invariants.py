"""Laws that tie the analyses together, checked on the odd-rows tables.

Totals must add up across reports, running figures must end at the group's total, a group's best
member cannot exceed the group, stricter definitions must count no more than looser ones, and
numbering must run 1..n in value order.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.sources.star import Star


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return Star.load(spark, odd_dir)


def _total(df, col):
    return df.agg(F.sum(col)).first()[0] or Decimal("0")


def test_revenue_adds_up_across_reports(spark, odd_dir, star):
    total = jobs.total_sales(spark, odd_dir).first()[0]
    assert _total(jobs.revenue_by_status(spark, odd_dir), "revenue") == total
    joined = star.joined("location", "date").agg(F.sum("sales")).first()[0]
    assert _total(jobs.monthly_market_revenue(spark, odd_dir), "tot_revenue") == joined
    fact_rows = star.fact.count()
    assert _total(jobs.item_sales_band_counts(spark, odd_dir), "count") == fact_rows
    report = {r["dimension"]: r for r in jobs.star_integrity_checks(spark, odd_dir).collect()}
    assert all(r["fact_rows"] == fact_rows for r in report.values())


def test_running_figures_end_at_group_totals(spark, odd_dir, star):
    totals = {r["customer_key"]: r["customer_revenues"] for r in jobs.customer_revenue_snapshot(spark, odd_dir).collect()}
    last = {}
    for r in star.fact.select("customer_key", "order_date_key").collect():
        last[r[0]] = max(last.get(r[0], 0), r[1])
    running = jobs.customer_running_sales(spark, odd_dir).collect()
    dated = star.fact.select("customer_key", "order_date_key")
    # Every row on the customer's last date carries the customer's total.
    finals = {r[0] for r in dated.collect() if r[1] == last[r[0]]}
    for customer in finals:
        values = {r[1] for r in running if r[0] == customer}
        assert totals[customer] in values
    market_total = defaultdict(Decimal)
    for r in jobs.monthly_market_revenue(spark, odd_dir).collect():
        market_total[r["market"]] += r["tot_revenue"] or Decimal("0")
    ends = {}
    for r in jobs.market_running_revenue(spark, odd_dir).collect():
        key = (r["year"], r["month_name"])
        if r["market"] not in ends or key > ends[r["market"]][0]:
            ends[r["market"]] = (key, r["running_market_revenue"])
    assert {m: v for m, (_, v) in ends.items()} == dict(market_total)


def test_best_member_never_exceeds_its_group(spark, odd_dir):
    for r in jobs.monthly_product_kpi(spark, odd_dir).collect():
        if r["top_product_revenue"] is not None and r["revenue"] is not None:
            assert r["top_product_revenue"] <= r["revenue"]
    for r in jobs.executive_kpi(spark, odd_dir).collect():
        if r["top_customer_revenue"] is not None:
            assert r["top_customer_revenue"] <= r["monthly_revenue"]
    for r in jobs.customer_segment_kpi(spark, odd_dir).collect():
        if r["top_customer_revenue"] is not None:
            assert r["top_customer_revenue"] <= r["revenue"]


def test_stricter_definitions_count_less(spark, odd_dir):
    for r in jobs.late_definition_reconciliation(spark, odd_dir).collect():
        assert r["late_by_status_exact"] <= r["late_by_status_any_case"] <= r["items"]
    for r in jobs.monthly_late_delivery_rate(spark, odd_dir).collect():
        assert r["late_delivery_rate"] is None or Decimal("0") <= r["late_delivery_rate"] <= Decimal("1")
    narrow = jobs.high_value_late_fast_items(spark, odd_dir)
    wide = jobs.high_value_late_or_fast_items(spark, odd_dir)
    assert narrow.exceptAll(wide).count() == 0


def test_numbering_and_cohorts(spark, odd_dir):
    per_customer = defaultdict(list)
    for r in jobs.customer_order_row_numbers(spark, odd_dir).collect():
        per_customer[r["customer_key"]].append((r["customer_ranking"], r["total_sales"]))
    for rows in per_customer.values():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        values = [v for _, v in rows]
        present = [v for v in values if v is not None]
        assert present == sorted(present) and values[: len(present)] == present
    for r in jobs.customer_cohort_retention(spark, odd_dir).collect():
        if r["months_since_first"] == 0:
            assert r["active_customers"] == r["cohort_size"]
        assert r["active_customers"] <= r["cohort_size"]
    orders = defaultdict(int)
    for r in jobs.customer_lifetime_kpi(spark, odd_dir).collect():
        orders[r["customer_key"]] += 1
    for r in jobs.customer_lifetime_summary(spark, odd_dir).collect():
        assert r["total_orders"] == orders[r["customer_key"]]
