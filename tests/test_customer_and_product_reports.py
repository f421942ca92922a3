"""Restated revenue, baskets, churn, classes, scores, profit and clean items: against DuckDB, and their own laws."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.aggregates import latest_versions
from orderlens.operators.totals import total_beyond
from orderlens.plans import churn, cleaning, demand, history, profit, restatement
from orderlens.plans.mart import monthly_market_revenue_frame
from orderlens.sources.schemas import DIM_CUSTOMER, DIM_DATE, FACT_ORDER_ITEM
from orderlens.sources.star import Star
from tests.compare import assert_same, duck_rows


def test_the_last_restatement_is_the_current_mart(spark, odd_dir):
    star = Star.load(spark, odd_dir)
    known = restatement.revenue_restatement(star)
    last = known.where(F.col("known_month") == known.agg(F.max("known_month")).scalar())
    current = monthly_market_revenue_frame(star.with_fact(latest_versions(star.fact)))
    columns = ["market", "year", "month"]
    assert set(last.select(*columns, "known_revenue", "known_orders").collect()) == set(
        current.select(*columns, "tot_revenue", "tot_orders").collect())


def test_exactly_twice_the_usual_gap_is_no_risk(spark, tmp_path):
    # Made up: purchases on days 1 and 11 give a gap of 10, so 20 days after the 11th is the 31st, the month's last day.
    days = [dt.date(2022, 1, d) for d in (1, 10, 11)] + [dt.date(2022, 2, 27), dt.date(2022, 4, 1)]
    keys = {day: day.year * 10_000 + day.month * 100 + day.day for day in days}
    bought = [(1, days[0]), (1, days[2]), (2, days[0]), (2, days[1]), (3, days[3]), (4, days[4])]
    fact = spark.createDataFrame(
        [(k, k, customer, 1, 1, 1, keys[day], Decimal(1), 1, None, 1, None, None, dt.datetime(2023, 1, 1))
         for k, (customer, day) in enumerate(bought)], FACT_ORDER_ITEM)
    customers = spark.createDataFrame([(k, "A", "B", "Consumer") for k in range(1, 5)], DIM_CUSTOMER)
    dates = spark.createDataFrame([(keys[d], d, d.year, d.month, d.strftime("%B")) for d in days], DIM_DATE)
    star = Star(fact, customers, None, None, None, dates)
    report = churn.customer_churn_risk(star, str(tmp_path / "risk"))
    found = {(r.year, r.month): (r.repeat_customers, r.at_risk_customers) for r in report.collect()}
    assert found == {(2022, 1): (2, 1), (2022, 2): (2, 2), (2022, 4): (2, 2)}
    written = spark.read.parquet(str(tmp_path / "risk"))
    assert sorted((r.month, r.customer_key) for r in written.collect()) == [(1, 2), (2, 1), (2, 2), (4, 1), (4, 2)]


@pytest.mark.parametrize("above", [True, False])
@pytest.mark.parametrize("ranges", [2, 7, None])
def test_totals_beyond_a_value_are_exact_across_ranges(spark, above, ranges):
    rng = random.Random(ranges)
    values = [rng.choice([0, 1, 1, rng.randrange(500)]) for _ in range(700)]
    rows = spark.createDataFrame([(v, v + 1) for v in values], "v int, w int")
    found = {r.v: r.t for r in total_beyond(rows, "v", F.col("w"), "t", above, ranges).collect()}
    assert found == {v: sum(o + 1 for o in values if (o > v if above else o < v)) for v in values}


def test_revenue_adds_up_in_each_grouping(spark, odd_dir):
    groupings: dict[tuple[str, str], Decimal] = {}
    for row in jobs.profit_report(spark, odd_dir).collect():
        level = row.place_level, row.time_level
        groupings[level] = groupings.get(level, Decimal(0)) + (row.revenue or 0)
    assert len(groupings) == 9 and len(set(groupings.values())) == 1


def test_every_item_is_clean_or_set_aside(spark, odd_dir, tmp_path):
    star, path = Star.load(spark, odd_dir), str(tmp_path / "items")
    clean = cleaning.clean_order_items(star, path)
    aside = cleaning.quarantined_order_items(star, path)
    ids = [row.order_item_id for part in (clean, aside) for row in part.select("order_item_id").collect()]
    assert len(ids) == len(set(ids)) == star.fact.select("order_item_id").distinct().count()
    assert aside.count() > 0 and aside.where("size(unknown_keys) = 0").count() == 0
    known = star.product.select("product_key")
    assert aside.where("array_contains(unknown_keys, 'product_key')").join(known, "product_key").count() == 0


def test_history_matches_duckdb_and_gives_back_any_moment(spark, odd_dir):
    past = jobs.order_item_history(spark, odd_dir)
    assert_same(past.withColumn("changed_columns", F.array_join("changed_columns", ",")), odd_dir, history.ORDER_ITEM_HISTORY_SQL)
    fact = Star.load(spark, odd_dir).fact
    moment = "TIMESTAMP '2023-06-15 12:00:00'"
    then = past.where(f"valid_from <= {moment} AND (valid_to > {moment} OR valid_to IS NULL)").drop("valid_from", "valid_to", "changed_columns")
    expected = latest_versions(fact.where(f"loaded_at <= {moment}")).select(*then.columns)
    assert then.count() == expected.count() > 0 and then.exceptAll(expected).count() == 0


def test_the_parts_of_a_revenue_change_add_up(spark, odd_dir):
    rows = jobs.revenue_change_drivers(spark, odd_dir).collect()
    assert rows and all(r.new_products + r.dropped_products + r.volume_effect + r.price_effect == r.revenue_change for r in rows)


MONTHLY_UNITS_SQL = """
WITH v AS (SELECT DISTINCT * FROM fact_order_item QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY loaded_at DESC) = 1)
SELECT product_key, date_trunc('month', full_date)::DATE AS month, coalesce(sum(order_item_quantity), 0)::DOUBLE AS units
FROM v JOIN dim_product USING (product_key) JOIN dim_date ON order_date_key = date_key GROUP BY 1, 2
"""


@pytest.mark.parametrize("first", [dt.date(2024, 10, 1), dt.date(2024, 1, 1)])
def test_demand_forecast_beats_repeating_last_year(spark, sf_mid, first):
    units = {(product, month): n for product, month, n in duck_rows(sf_mid, MONTHLY_UNITS_SQL)[1]}
    rows = demand.product_demand_forecast(Star.load(spark, sf_mid), first).collect()
    sold = {product for product, month in units if month < first}
    assert {(r.product_key, r.month) for r in rows} == {(p, first.replace(month=first.month + k)) for p in sold for k in range(3)}
    assert len(rows) == 3 * len(sold) and all(r.forecast_units >= 0 for r in rows)
    error = sum(abs(r.forecast_units - units.get((r.product_key, r.month), 0)) for r in rows)
    year_ago = sum(abs(units.get((r.product_key, r.month.replace(year=r.month.year - 1)), 0) - units.get((r.product_key, r.month), 0)) for r in rows)
    assert error <= 0.9 * year_ago


def test_demand_forecast_reads_nothing_from_the_forecast_months_on(spark, odd_dir):
    star, first = Star.load(spark, odd_dir), dt.date(2023, 7, 1)
    earlier = star.fact.join(star.date.where(F.col("full_date") < F.lit(first)), F.col("order_date_key") == F.col("date_key"), "left_semi")
    found = {tuple(r) for r in demand.product_demand_forecast(star, first).collect()}
    assert found and found == {tuple(r) for r in demand.product_demand_forecast(star.with_fact(earlier), first).collect()}


def test_demand_forecast_of_a_new_shop_and_an_empty_one(spark):
    # Made up: product 1 sells 2 units a month and once 900, product 2 sold once; there is no earlier year to compare with.
    days = [dt.date(2024, month, 5) for month in range(1, 9)]
    sales = [(1, day, 900 if day.month == 4 else 2) for day in days] + [(2, days[0], 8)]
    fact = spark.createDataFrame(
        [(k, k, 1, product, 1, 1, day.month, Decimal(1), units, None, 1, None, None, dt.datetime(2024, 9, 1))
         for k, (product, day, units) in enumerate(sales)], FACT_ORDER_ITEM)
    products = spark.createDataFrame([(1,), (2,)], "product_key long")
    dates = spark.createDataFrame([(day.month, day, day.year, day.month, day.strftime("%B")) for day in days], DIM_DATE)
    star = Star(fact, None, products, None, None, dates)
    found = {(r.product_key, r.month.month): r.forecast_units for r in demand.product_demand_forecast(star, dt.date(2024, 9, 1)).collect()}
    items = 9 / 12
    assert found == pytest.approx({(p, m): rate * items for p, rate in ((1, 2.0), (2, 0.0)) for m in (9, 10, 11)})
    assert demand.product_demand_forecast(star.with_fact(fact.limit(0))).count() == 0
