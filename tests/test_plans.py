"""Physical-plan properties that matter at scale, read from ``explain()`` output."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from orderlens import jobs

BATCH_JOBS = [
    name for name in dir(jobs)
    if not name.startswith("_") and callable(getattr(jobs, name)) and getattr(jobs, name).__module__ == jobs.__name__
    and name not in {"upsert_order_items", "monthly_market_revenue_stream", "customer_revenue_stream",
                     "late_delivery_risk_model", "star_integrity_checks", "customer_revenue_snapshot", "top_customers",
                     "segment_revenue_snapshot", "segment_tiers", "temp_table_as"}
]


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_rows_and_no_cartesian_products(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_filters_reach_the_scan(spark, sf_small):
    plan = plan_of(jobs.high_value_items(spark, sf_small))
    assert re.search(r"PushedFilters: \[IsNotNull\(sales\), GreaterThan\(sales,500\.00\)\]", plan)
    assert "ReadSchema: struct<order_item_id:bigint,order_id:bigint,sales:decimal(18,2)>" in plan


def test_top_n_per_group_limits_before_the_shuffle(spark, sf_small):
    plan = plan_of(jobs.country_year_product_leaderboard(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


WINDOW_NODE = re.compile(r"\(\d+\) Window\nInput \[\d+\]: \[([^\]]*)\]\nArguments: \[.*\], \[([^\]]*)\], \[")


@pytest.mark.parametrize("name", ["customer_previous_sale", "customer_order_row_numbers", "customer_order_ranks",
                                  "customer_running_sales", "items_with_customer_total"])
def test_customer_sequences_never_window_over_a_whole_customer(spark, sf_small, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_small))
    for inputs, partition in WINDOW_NODE.findall(plan):
        keys = [k.strip() for k in partition.split(",") if k.strip()]
        if len(keys) == 1:
            # A window keyed by the customer alone must run over pre-aggregated rows, never items or orders.
            assert "order_id" not in inputs and "order_item_id" not in inputs, (name, inputs, keys)


def test_order_numbers_shuffle_the_orders_once_after_totalling_them(spark, sf_small):
    plan = plan_of(jobs.customer_order_row_numbers(spark, sf_small))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert sum("order_id" in columns and "total_sales" in columns for columns in shuffled) == 1


def test_executive_kpi_scans_the_fact_once(spark, sf_small):
    plan = plan_of(jobs.executive_kpi(spark, sf_small))
    assert plan.count("fact_order_item.parquet") == 1
