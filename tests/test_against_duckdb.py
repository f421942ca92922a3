"""Each analysis against its DuckDB statement, on the regular tables and on the odd-rows tables.

The odd-rows tables carry NULLs, repeated rows, repeated keys and orphan keys, so they exercise the
NULL, ordering and tie rules that the regular tables rarely reach.
"""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.plans import (
    categories,
    customers,
    dashboards,
    delivery,
    integrity,
    items,
    lifecycle,
    mart,
    orders,
    rankings,
    timeseries,
)
from tests.compare import assert_same

CASES = [
    ("high_value_items", jobs.high_value_items, items.HIGH_VALUE_ITEMS_SQL),
    ("high_value_late_items", jobs.high_value_late_items, items.HIGH_VALUE_LATE_ITEMS_SQL),
    ("high_value_or_late_items", jobs.high_value_or_late_items, items.HIGH_VALUE_OR_LATE_ITEMS_SQL),
    ("high_value_late_fast_items", jobs.high_value_late_fast_items, items.HIGH_VALUE_LATE_FAST_ITEMS_SQL),
    ("high_value_late_or_fast_items", jobs.high_value_late_or_fast_items, items.HIGH_VALUE_LATE_OR_FAST_ITEMS_SQL),
    ("top_item_sales", jobs.top_item_sales, items.TOP_ITEM_SALES_SQL),
    ("bottom_item_sales", jobs.bottom_item_sales, items.BOTTOM_ITEM_SALES_SQL),
    ("delivery_statuses", jobs.delivery_statuses, items.DELIVERY_STATUSES_SQL),
    ("lowest_sales_item_details", jobs.lowest_sales_item_details, items.LOWEST_SALES_ITEM_DETAILS_SQL),
    ("lowest_profit_items", jobs.lowest_profit_items, items.LOWEST_PROFIT_ITEMS_SQL),
    ("top_late_orders", jobs.top_late_orders, orders.TOP_LATE_ORDERS_SQL),
    ("total_sales", jobs.total_sales, orders.TOTAL_SALES_SQL),
    ("revenue_by_status", jobs.revenue_by_status, orders.REVENUE_BY_STATUS_SQL),
    ("order_item_count", jobs.order_item_count, orders.ORDER_ITEM_COUNT_SQL),
    ("top_orders_by_revenue", jobs.top_orders_by_revenue, orders.TOP_ORDERS_BY_REVENUE_SQL),
    ("top5_orders", jobs.top5_orders, orders.TOP5_ORDERS_SQL),
    ("lowest_avg_item_sales_orders", jobs.lowest_avg_item_sales_orders, orders.LOWEST_AVG_ITEM_SALES_ORDERS_SQL),
    ("orders_over_revenue", jobs.orders_over_revenue, orders.ORDERS_OVER_REVENUE_SQL),
    ("orders_over_2000", jobs.orders_over_2000, orders.ORDERS_OVER_2000_SQL),
    ("top_statuses_by_revenue", jobs.top_statuses_by_revenue, orders.TOP_STATUSES_BY_REVENUE_SQL),
    ("statuses_over_revenue", jobs.statuses_over_revenue, orders.STATUSES_OVER_REVENUE_SQL),
    ("average_order_value", jobs.average_order_value, orders.AVERAGE_ORDER_VALUE_SQL),
    ("max_order_value", jobs.max_order_value, orders.MAX_ORDER_VALUE_SQL),
    ("min_order_value", jobs.min_order_value, orders.MIN_ORDER_VALUE_SQL),
    ("orders_above_average", jobs.orders_above_average, orders.ORDERS_ABOVE_AVERAGE_SQL),
    ("avg_order_value_by_status", jobs.avg_order_value_by_status, orders.AVG_ORDER_VALUE_BY_STATUS_SQL),
    ("top_products_by_quantity", jobs.top_products_by_quantity, orders.TOP_PRODUCTS_BY_QUANTITY_SQL),
    ("avg_product_quantity", jobs.avg_product_quantity, orders.AVG_PRODUCT_QUANTITY_SQL),
    ("monthly_market_revenue", jobs.monthly_market_revenue, mart.MONTHLY_MARKET_REVENUE_SQL),
    ("customer_revenue_snapshot", jobs.customer_revenue_snapshot, mart.CUSTOMER_REVENUE_SNAPSHOT_SQL),
    ("top_customers", jobs.top_customers, mart.TOP_CUSTOMERS_SQL),
    ("segment_revenue_snapshot", jobs.segment_revenue_snapshot, mart.SEGMENT_REVENUE_SNAPSHOT_SQL),
    ("segment_tiers", jobs.segment_tiers, mart.SEGMENT_TIERS_SQL),
    ("segment_avg_customer_revenue", jobs.segment_avg_customer_revenue, mart.SEGMENT_AVG_CUSTOMER_REVENUE_SQL),
    ("item_sales_bands", jobs.item_sales_bands, customers.ITEM_SALES_BANDS_SQL),
    ("item_sales_band_counts", jobs.item_sales_band_counts, customers.ITEM_SALES_BAND_COUNTS_SQL),
    ("customer_value_segments", jobs.customer_value_segments, customers.CUSTOMER_VALUE_SEGMENTS_SQL),
    ("items_with_customer_total", jobs.items_with_customer_total, customers.ITEMS_WITH_CUSTOMER_TOTAL_SQL),
    ("customer_running_sales", jobs.customer_running_sales, customers.CUSTOMER_RUNNING_SALES_SQL),
    ("customer_previous_sale", jobs.customer_previous_sale, customers.CUSTOMER_PREVIOUS_SALE_SQL),
    ("status_shipping_risk", jobs.status_shipping_risk, customers.STATUS_SHIPPING_RISK_SQL),
    ("customer_order_row_numbers", jobs.customer_order_row_numbers, rankings.CUSTOMER_ORDER_ROW_NUMBERS_SQL),
    ("customer_order_ranks", jobs.customer_order_ranks, rankings.CUSTOMER_ORDER_RANKS_SQL),
    ("customer_smallest_orders", jobs.customer_smallest_orders, rankings.CUSTOMER_SMALLEST_ORDERS_SQL),
    ("customer_orders_rank_le2", jobs.customer_orders_rank_le2, rankings.CUSTOMER_ORDERS_RANK_LE2_SQL),
    ("top_products_per_country", jobs.top_products_per_country, rankings.TOP_PRODUCTS_PER_COUNTRY_SQL),
    ("top_customers_per_segment", jobs.top_customers_per_segment, rankings.TOP_CUSTOMERS_PER_SEGMENT_SQL),
    ("countries_per_shipping_mode", jobs.countries_per_shipping_mode, rankings.COUNTRIES_PER_SHIPPING_MODE_SQL),
    ("top_shipping_modes_per_country", jobs.top_shipping_modes_per_country,
     rankings.TOP_SHIPPING_MODES_PER_COUNTRY_SQL),
    ("country_year_product_leaderboard", jobs.country_year_product_leaderboard,
     rankings.COUNTRY_YEAR_PRODUCT_LEADERBOARD_SQL),
    ("top_products_per_category", jobs.top_products_per_category, rankings.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("top_customers_per_market", jobs.top_customers_per_market, rankings.TOP_CUSTOMERS_PER_MARKET_SQL),
    ("delivery_risk_rounded_rate", jobs.delivery_risk_rounded_rate, delivery.DELIVERY_RISK_ROUNDED_RATE_SQL),
    ("delivery_risk_exact_rate", jobs.delivery_risk_exact_rate, delivery.DELIVERY_RISK_EXACT_RATE_SQL),
    ("product_join_count", jobs.product_join_count, delivery.PRODUCT_JOIN_COUNT_SQL),
    ("repeated_product_keys", jobs.repeated_product_keys, delivery.REPEATED_PRODUCT_KEYS_SQL),
    ("risk_status_pairs", jobs.risk_status_pairs, delivery.RISK_STATUS_PAIRS_SQL),
    ("shipping_mode_sales_formatted", jobs.shipping_mode_sales_formatted,
     delivery.SHIPPING_MODE_SALES_FORMATTED_SQL),
    ("late_definition_reconciliation", jobs.late_definition_reconciliation,
     delivery.LATE_DEFINITION_RECONCILIATION_SQL),
    ("star_integrity_checks", jobs.star_integrity_checks, integrity.STAR_INTEGRITY_CHECKS_SQL),
    ("executive_kpi", jobs.executive_kpi, dashboards.EXECUTIVE_KPI_SQL),
    ("monthly_product_kpi", jobs.monthly_product_kpi, dashboards.MONTHLY_PRODUCT_KPI_SQL),
    ("monthly_shipping_kpi", jobs.monthly_shipping_kpi, dashboards.MONTHLY_SHIPPING_KPI_SQL),
    ("customer_segment_kpi", jobs.customer_segment_kpi, dashboards.CUSTOMER_SEGMENT_KPI_SQL),
    ("monthly_late_delivery_rate", jobs.monthly_late_delivery_rate, dashboards.MONTHLY_LATE_DELIVERY_RATE_SQL),
    ("country_running_revenue", jobs.country_running_revenue, timeseries.COUNTRY_RUNNING_REVENUE_SQL),
    ("country_mom_growth", jobs.country_mom_growth, timeseries.COUNTRY_MOM_GROWTH_SQL),
    ("market_rolling_revenue", jobs.market_rolling_revenue, timeseries.MARKET_ROLLING_REVENUE_SQL),
    ("market_growth_kpi", jobs.market_growth_kpi, timeseries.MARKET_GROWTH_KPI_SQL),
    ("market_revenue_growth", jobs.market_revenue_growth, timeseries.MARKET_REVENUE_GROWTH_SQL),
    ("market_running_revenue", jobs.market_running_revenue, timeseries.MARKET_RUNNING_REVENUE_SQL),
    ("market_rolling_kpi", jobs.market_rolling_kpi, timeseries.MARKET_ROLLING_KPI_SQL),
    ("market_moving_average", jobs.market_moving_average, timeseries.MARKET_MOVING_AVERAGE_SQL),
    ("market_trend_dashboard", jobs.market_trend_dashboard, timeseries.MARKET_TREND_DASHBOARD_SQL),
    ("market_trend_calendar", jobs.market_trend_calendar, timeseries.MARKET_TREND_CALENDAR_SQL),
    ("customer_lifetime_kpi", jobs.customer_lifetime_kpi, lifecycle.CUSTOMER_LIFETIME_KPI_SQL),
    ("customer_lifetime_summary", jobs.customer_lifetime_summary, lifecycle.CUSTOMER_LIFETIME_SUMMARY_SQL),
    ("customer_cohort_month", jobs.customer_cohort_month, lifecycle.CUSTOMER_COHORT_MONTH_SQL),
    ("customer_cohort_retention", jobs.customer_cohort_retention, lifecycle.CUSTOMER_COHORT_RETENTION_SQL),
    ("monthly_category_kpi", jobs.monthly_category_kpi, categories.MONTHLY_CATEGORY_KPI_SQL),
    ("late_delivery_by_lane", jobs.late_delivery_by_lane, delivery.LATE_DELIVERY_BY_LANE_SQL),
    ("customer_repeat_rate", jobs.customer_repeat_rate, categories.CUSTOMER_REPEAT_RATE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, sf_mid, name, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_on_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
