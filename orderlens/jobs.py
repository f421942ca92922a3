"""Runnable jobs: one ``(spark, folder) -> DataFrame`` function per analysis.

``folder`` holds the star schema as ``<table>.parquet`` files.  Each job reads the tables it needs
with their declared schemas and returns the analysis with its default parameters; call the functions
in :mod:`orderlens.plans` directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.catalog import write_table
from orderlens.plans import (
    approx,
    baskets,
    categories,
    churn,
    cleaning,
    customers,
    dashboards,
    delivery,
    demand,
    drivers,
    history,
    integrity,
    items,
    lifecycle,
    mart,
    orders,
    primitives,
    profit,
    published,
    rankings,
    restatement,
    risk_model,
    scoring,
    timeseries,
)
from orderlens import streaming
from orderlens.session import run_output_path
from orderlens.sources.star import Star


def _star(spark: SparkSession, folder: str) -> Star:
    return Star.load(spark, folder)


# Item lookups.

def high_value_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with ``sales > over`` (NULL sales excluded)."""
    return items.high_value_items(_star(spark, folder))


def high_value_late_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with ``sales > over`` whose status reads ``late delivery`` in any letter case."""
    return items.high_value_late_items(_star(spark, folder))


def high_value_or_late_items(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with ``sales > over`` or a late status; a NULL in one test does not block the other."""
    return items.high_value_or_late_items(_star(spark, folder))


def high_value_late_fast_items(spark: SparkSession, folder: str) -> DataFrame:
    """High sales AND late status AND fewer than ``under_days`` real shipping days."""
    return items.high_value_late_fast_items(_star(spark, folder))


def high_value_late_or_fast_items(spark: SparkSession, folder: str) -> DataFrame:
    """High sales AND (late status OR fewer than ``under_days`` real shipping days)."""
    return items.high_value_late_or_fast_items(_star(spark, folder))


def top_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` largest sales values; NULL counts as larger than any number."""
    return items.top_item_sales(_star(spark, folder))


def bottom_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` smallest sales values; NULL counts as larger than any number."""
    return items.bottom_item_sales(_star(spark, folder))


def delivery_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct status values, compared exactly (variant spellings stay apart)."""
    return items.delivery_statuses(_star(spark, folder))


def lowest_sales_item_details(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity and benefit of the ``k`` rows with the smallest sales (ties broken by item id)."""
    return items.lowest_sales_item_details(_star(spark, folder))


def lowest_profit_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` rows with the smallest benefit (losses first; ties broken by item id)."""
    return items.lowest_profit_items(_star(spark, folder))


# Order, status and product aggregates.

def top_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (order, status as stored) among late-status items; the ``k`` largest."""
    return orders.top_late_orders(_star(spark, folder))


def total_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Overall revenue; NULL for an empty table or when every sales value is NULL."""
    return orders.total_sales(_star(spark, folder))


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per delivery status value (NULL status is one group)."""
    return orders.revenue_by_status(_star(spark, folder))


def order_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of fact rows with an order item id (not a distinct count)."""
    return orders.order_item_count(_star(spark, folder))


def top_orders_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` orders with the most revenue; NULL totals count as largest (k=20)."""
    return orders.top_orders_by_revenue(_star(spark, folder), k=20)


def top5_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` orders with the most revenue; NULL totals count as largest (k=5)."""
    return orders.top_orders_by_revenue(_star(spark, folder), k=5)


def lowest_avg_item_sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` orders with the smallest mean item sales, rounded to cents."""
    return orders.lowest_avg_item_sales_orders(_star(spark, folder))


def orders_over_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every order whose revenue exceeds ``over``; ``column`` names the revenue column (over=1000)."""
    return orders.orders_over_revenue(_star(spark, folder), over=1000)


def orders_over_2000(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with revenue above 2000; the revenue column is named ``total_orders``."""
    return orders.orders_over_revenue(_star(spark, folder), over=2000, column="total_orders")


def top_statuses_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses with revenue above ``over``, the ``k`` largest first."""
    return orders.top_statuses_by_revenue(_star(spark, folder))


def statuses_over_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Every status with revenue above ``over``."""
    return orders.statuses_over_revenue(_star(spark, folder))


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-NULL order totals, exact and rounded to cents."""
    return orders.average_order_value(_star(spark, folder))


def max_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """The largest order total."""
    return orders.max_order_value(_star(spark, folder))


def min_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest order total."""
    return orders.min_order_value(_star(spark, folder))


def orders_above_average(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose total is strictly above the unrounded mean order total, the ``k`` largest."""
    return orders.orders_above_average(_star(spark, folder))


def avg_order_value_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Per status, the exact mean of (order, status) revenue totals, largest first."""
    return orders.avg_order_value_by_status(_star(spark, folder))


def top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` products with the most units; the column keeps the name ``average_quantity``."""
    return orders.top_products_by_quantity(_star(spark, folder))


def avg_product_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean of the per-product unit totals, rounded to cents."""
    return orders.avg_product_quantity(_star(spark, folder))


# Snapshots and the monthly mart.

def monthly_market_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the monthly mart under its name, replacing an earlier one, and read it."""
    return published.publish_mart(spark, folder)


def customer_revenue_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Take the snapshot of revenue per customer and read it by its name."""
    return published.take_snapshot(spark, folder, published.CUSTOMER_SNAPSHOT)


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ``k`` snapshot rows with the largest revenue; NULL revenue counts as largest."""
    return mart.top_customers(published.stored(spark, folder, published.CUSTOMER_SNAPSHOT))


def segment_revenue_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Take the snapshot of revenue per segment and read it by its name."""
    return published.take_snapshot(spark, folder, published.SEGMENT_SNAPSHOT)


def segment_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Tier each segment by its total revenue: platinum above, gold between the bounds, else silver."""
    return mart.segment_tiers(published.stored(spark, folder, published.SEGMENT_SNAPSHOT))


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mart and both snapshots, and check each against total sales."""
    return published.publish_marts(spark, folder)


def segment_avg_customer_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Mean revenue per buying customer in each segment, tiered on the unrounded mean."""
    return mart.segment_avg_customer_revenue(_star(spark, folder))


# Reports over current item versions, and comparisons of every product or customer with all others.

def revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each market month as it was known at the end of every load month."""
    return restatement.revenue_restatement(_star(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products in the same order, compared with chance."""
    return baskets.products_bought_together(_star(spark, folder))


def customer_churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat customers per month and segment who stay away unusually long; those customers are written as a table."""
    return churn.customer_churn_risk(_star(spark, folder), run_output_path(spark, folder, "customers_at_risk"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's class by its part in total revenue."""
    return scoring.product_abc_classes(_star(spark, folder))


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every customer's scores for recency, number of orders and revenue."""
    return scoring.customer_rfm_scores(_star(spark, folder))


def profit_report(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, profit, margin and orders with subtotals over places and time."""
    return profit.profit_report(_star(spark, folder))


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table of current order items; rows with unknown keys are written to a table of their own."""
    return cleaning.clean_order_items(_star(spark, folder), run_output_path(spark, folder, "order_items"))


def order_item_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every past state of each order item with its time of validity, written as a table."""
    return write_table(history.order_item_history(_star(spark, folder)), run_output_path(spark, folder, "order_item_history"))


def repurchase_after_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """How often customers order again within 90 days after a late order and after any other."""
    return drivers.repurchase_after_late_delivery(_star(spark, folder))


def revenue_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Each market's yearly revenue change by new and dropped products, units sold and prices."""
    return drivers.revenue_change_drivers(_star(spark, folder))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every customer that go with what they have bought."""
    return baskets.product_recommendations(_star(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected units of every product in the next three months."""
    return demand.product_demand_forecast(_star(spark, folder))


# Banding and per-customer sequences.

def item_sales_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row labelled ``high`` / ``medium`` / ``low`` by sales (NULL sales is ``low``)."""
    return customers.item_sales_bands(_star(spark, folder))


def item_sales_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of fact rows per sales band."""
    return customers.item_sales_band_counts(_star(spark, folder))


def customer_value_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers (NULL key is one) per revenue band: ``High value`` / ``Medium value`` / ``low value``."""
    return customers.customer_value_segments(_star(spark, folder))


def items_with_customer_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row beside its customer's total revenue (NULL customers share one total)."""
    return customers.items_with_customer_total(_star(spark, folder))


def customer_running_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row with its customer's revenue up to and including the row's order date."""
    return customers.customer_running_sales(_star(spark, folder))


def customer_previous_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact row beside the sales of the customer's previous item and the difference."""
    return customers.customer_previous_sale(_star(spark, folder))


def status_shipping_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Per status, the exact mean real shipping days (cents) and ``Risky`` when it exceeds ``days``."""
    return customers.status_shipping_risk(_star(spark, folder))


# Rankings and leaderboards.

def customer_order_row_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders numbered 1..n by ascending revenue (NULL last; ties by order id)."""
    return rankings.customer_order_row_numbers(_star(spark, folder))


def customer_order_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders ranked by ascending revenue; ties share a rank, gaps follow."""
    return rankings.customer_order_ranks(_star(spark, folder))


def customer_smallest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's orders whose revenue rank is at most ``n`` (ties kept) (n=3)."""
    return rankings.customer_smallest_orders(_star(spark, folder), n=3)


def customer_orders_rank_le2(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's two smallest orders with ties, as ``total_revenues`` and ``ranking``."""
    return rankings.customer_smallest_orders(
        _star(spark, folder), n=2, total_col="total_revenues", rank_col="ranking"
    )


def top_products_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """Highest-revenue product names per order country, ties kept; the place is output as market."""
    return rankings.top_products_per_country(_star(spark, folder))


def top_customers_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` highest-revenue customers per segment (ties numbered by customer key)."""
    return rankings.top_customers_per_segment(_star(spark, folder))


def countries_per_shipping_mode(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` lowest-revenue countries per shipping mode (NULL last; ties by country)."""
    return rankings.countries_per_shipping_mode(_star(spark, folder))


def top_shipping_modes_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` highest-revenue shipping modes per country, ties kept."""
    return rankings.top_shipping_modes_per_country(_star(spark, folder))


def country_year_product_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` best (product name, category) pairs per country and year, sorted for display."""
    return rankings.country_year_product_leaderboard(_star(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` highest-revenue products per category (NULL category is one), ties kept."""
    return rankings.top_products_per_category(_star(spark, folder))


def top_customers_per_market(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` highest-revenue customers (NULL key is one) per market, ties kept."""
    return rankings.top_customers_per_market(_star(spark, folder))


# Delivery risk and data checks.

def delivery_risk_rounded_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipping mode; ``Risky`` when rounded mean days > ``days`` or the rounded late share > ``rate``."""
    return delivery.delivery_risk_rounded_rate(_star(spark, folder))


def delivery_risk_exact_rate(spark: SparkSession, folder: str) -> DataFrame:
    """As :func:`delivery_risk_rounded_rate`, but the late share is tested unrounded (exactly)."""
    return delivery.delivery_risk_exact_rate(_star(spark, folder))


def product_join_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the fact-product inner join, counted from per-key row counts (one row per product key)."""
    return delivery.product_join_count(_star(spark, folder))


def repeated_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Product keys on more than one fact row, with their row counts."""
    return delivery.repeated_product_keys(_star(spark, folder))


def risk_status_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (late flag, status) pairs; NULL is a value in either column."""
    return delivery.risk_status_pairs(_star(spark, folder))


def shipping_mode_sales_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per shipping mode as display text with thousands separators."""
    return delivery.shipping_mode_sales_formatted(_star(spark, folder))


def late_definition_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipping mode, items counted late under each definition and where the definitions disagree."""
    return delivery.late_definition_reconciliation(_star(spark, folder))


def late_delivery_by_lane(spark: SparkSession, folder: str) -> DataFrame:
    """Per (shipping mode, order country): items, flagged items, their share, and both risk rules."""
    return delivery.late_delivery_by_lane(_star(spark, folder))


def star_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dimension link: matched, NULL-key and orphan fact rows, orphan keys, dimension size."""
    report = integrity.star_integrity_checks(_star(spark, folder))
    return write_table(report, run_output_path(spark, folder, "star_integrity_checks"))


# Monthly dashboards.

def executive_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and month: revenue, orders, order value, late items, best customer, revenue rank."""
    return dashboards.executive_kpi(_star(spark, folder))


def monthly_product_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and month: order counts, revenue and the best product name."""
    return dashboards.monthly_product_kpi(_star(spark, folder))


def monthly_shipping_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and month: revenue, item days and late items per mode order, and the top mode."""
    return dashboards.monthly_shipping_kpi(_star(spark, folder))


def customer_segment_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per segment and month: revenue, buying customers, revenue per customer and the top customer."""
    return dashboards.customer_segment_kpi(_star(spark, folder))


def monthly_late_delivery_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per market and month: items with a status, exact-status late items, their share, mean days."""
    return dashboards.monthly_late_delivery_rate(_star(spark, folder))


# Time series.

def country_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue per order country and its running total in calendar order (never reset)."""
    return timeseries.country_running_revenue(_star(spark, folder))


def country_mom_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Change from the country's previous month with rows, and growth (calendar order)."""
    return timeseries.country_mom_growth(_star(spark, folder))


def market_rolling_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Rolling sum of the mart's revenue over ``rows`` rows in year, month-name order."""
    return timeseries.market_rolling_revenue(published.stored(spark, folder))


def market_growth_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Previous value (0 when none), change, growth fraction and rolling sum, in month-name order."""
    return timeseries.market_growth_kpi(published.stored(spark, folder))


def market_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Previous value (0 when none), change and growth fraction."""
    return timeseries.market_revenue_growth(published.stored(spark, folder))


def market_running_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Running revenue per market in month-name order."""
    return timeseries.market_running_revenue(published.stored(spark, folder))


def market_rolling_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue beside its rolling sum; ``month`` holds the month name."""
    return timeseries.market_rolling_kpi(published.stored(spark, folder))


def market_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue beside the exact mean of its trailing ``rows`` rows, rounded to cents."""
    return timeseries.market_moving_average(published.stored(spark, folder))


def market_trend_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Growth fraction, running total and mean revenue, in month-name order by default."""
    return timeseries.market_trend_dashboard(published.stored(spark, folder))


def market_trend_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Previous month, change, growth, rolling and running revenue in true calendar order."""
    return timeseries.market_trend_calendar(published.stored(spark, folder))


def market_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next month's revenue per market after the market's last month in the mart, with a backtest."""
    return timeseries.market_revenue_forecast(published.stored(spark, folder))


# Customer lifecycle.

def customer_lifetime_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per (customer, order): first and last date, revenue, distinct orders (1) and revenue per order."""
    return lifecycle.customer_lifetime_kpi(_star(spark, folder))


def customer_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: first and last purchase, revenue, distinct orders and revenue per order."""
    return lifecycle.customer_lifetime_summary(_star(spark, folder))


def customer_cohort_month(spark: SparkSession, folder: str) -> DataFrame:
    """First day of the month of each customer's first purchase (NULL customer is one row)."""
    return lifecycle.customer_cohort_month(_star(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase cohort month and months since it: customers active then, and cohort size."""
    return lifecycle.customer_cohort_retention(_star(spark, folder))


# Approximate aggregates.

def approx_distinct_customers_by_market_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per market and month."""
    return approx.approx_distinct_customers_by_market_month(_star(spark, folder))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per market: number of orders with revenue, and approximate 50th, 90th, 99th percentile totals."""
    return approx.approx_order_value_quantiles(_star(spark, folder))


# Model, forecast and incremental jobs.

def late_delivery_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train on 2021-2023 and score the 2024 order items."""
    scores = risk_model.late_delivery_risk_model(_star(spark, folder))
    return write_table(scores, run_output_path(spark, folder, "late_delivery_risk_scores"))


def upsert_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the fact feed found in ``folder`` into its current table and return that table."""
    return streaming.upsert_order_items(spark, folder)


def monthly_market_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly market mart over the fact feed in ``folder``, counting each item's latest version."""
    return streaming.monthly_market_revenue_stream(spark, folder)


def customer_revenue_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer revenue over the fact feed in ``folder``, counting each item's latest version."""
    return streaming.customer_revenue_stream(spark, folder)


# Category and repeat-purchase reports.

def monthly_category_kpi(spark: SparkSession, folder: str) -> DataFrame:
    """Per (category, market, month): revenue, units, distinct orders and change from the previous month."""
    return categories.monthly_category_kpi(_star(spark, folder))


def customer_repeat_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per first-purchase cohort month: cohort size and customers buying again within each window."""
    return categories.customer_repeat_rate(_star(spark, folder))


# Building blocks, one construct each.

def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of every row of a dimension table."""
    return primitives.scan_table(_star(spark, folder))


def create_view(spark: SparkSession, folder: str) -> DataFrame:
    """Name a query as a view (replacing an earlier one) and read it."""
    return primitives.create_view(spark, folder)


def scan_view(spark: SparkSession, folder: str) -> DataFrame:
    """Read all columns of a named view."""
    return primitives.scan_view(spark, folder)


def drop_view(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the view if present, define it again, and read the new definition."""
    return primitives.drop_view_and_redefine(spark, folder)


def temp_table_as(spark: SparkSession, folder: str) -> DataFrame:
    """Store a query's result once (distinct orders per shipment key) and read it back."""
    return primitives.temp_table_as(_star(spark, folder))


def project_alias(spark: SparkSession, folder: str) -> DataFrame:
    """Pick and rename columns, one of them to a name with a space."""
    return primitives.project_alias(_star(spark, folder))


def filter_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing comparisons: sales >= 1000, quantity <= 2, shipping days = 0."""
    return primitives.filter_compare(_star(spark, folder))


def filter_and_or(spark: SparkSession, folder: str) -> DataFrame:
    """Rows passing (sales > 500 AND days < 2) OR status = 'Shipping canceled'."""
    return primitives.filter_and_or(_star(spark, folder))


def filter_ilike(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose status reads 'late delivery' in any letter case."""
    return primitives.filter_ilike(_star(spark, folder))


def filter_between(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with sales between 2000 and 5000, both ends included."""
    return primitives.filter_between(_star(spark, folder))


def filter_is_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a customer (guest orders)."""
    return primitives.filter_is_null(_star(spark, folder))


def filter_is_true(spark: SparkSession, folder: str) -> DataFrame:
    """Per status, rows whose flag IS TRUE and rows whose flag = true (equal counts; NULL is neither)."""
    return primitives.filter_is_true(_star(spark, folder))


def case_when(spark: SparkSession, folder: str) -> DataFrame:
    """Label rows by real shipping days; the first true branch wins, no match gives NULL."""
    return primitives.case_when(_star(spark, folder))


def select_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (order, customer) pairs."""
    return primitives.select_distinct(_star(spark, folder))


def derived_table(spark: SparkSession, folder: str) -> DataFrame:
    """Use a query as a table: orders with more than 4 items."""
    return primitives.derived_table(_star(spark, folder))


def cte_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Named steps reading earlier ones: order totals, then their band, then orders per band."""
    return primitives.cte_chain(_star(spark, folder))


def scalar_subquery(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose sales exceed the mean item sales (an uncorrelated scalar subquery, tested exactly)."""
    return primitives.scalar_subquery(_star(spark, folder))


def join_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with their product name; rows whose product key is missing or NULL drop."""
    return primitives.join_inner(_star(spark, folder))


def join_star(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with market, calendar month and shipping mode from three dimensions."""
    return primitives.join_star(_star(spark, folder))


def agg_count_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and customers per market."""
    return primitives.agg_count_distinct(_star(spark, folder))


def agg_avg(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean item sales and mean quantity per shipping mode, rounded to cents."""
    return primitives.agg_avg(_star(spark, folder))


def agg_min_max(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes of a date, a number and a text per market."""
    return primitives.agg_min_max(_star(spark, folder))


def agg_conditional_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipping mode, items with status exactly 'Late delivery', counted through an indicator."""
    return primitives.agg_conditional_sum(_star(spark, folder))


def sort_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per (status, flag), sorted by revenue descending (NULL first), then status and flag."""
    return primitives.sort_multi(_star(spark, folder))


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first ``n`` rows in item id and load time order."""
    return primitives.limit_rows(_star(spark, folder))


def fn_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: cost (sales - benefit), sales doubled, and unit price (exact, cents)."""
    return primitives.fn_arithmetic(_star(spark, folder))


def fn_round(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: a 7.5% charge on sales, rounded to cents with halves away from zero."""
    return primitives.fn_round(_star(spark, folder))


def fn_cast_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Per shipping mode: real over scheduled shipping days, an exact decimal ratio, not integer division."""
    return primitives.fn_cast_numeric(_star(spark, folder))


def fn_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """Per item: status with 'Unknown' for NULL, and sales with 0 for NULL."""
    return primitives.fn_coalesce(_star(spark, folder))


def fn_nullif(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: revenue per unit, NULL when the order has no units (a zero divisor becomes NULL)."""
    return primitives.fn_nullif(_star(spark, folder))
