"""Published marts: other sessions find them, the mart shows added rows, snapshots wait until they are taken again."""

from __future__ import annotations

import pytest

from orderlens import jobs
from orderlens.plans import published
from tests.compare import assert_same


@pytest.fixture
def star_folder(spark, sf_small, tmp_path):
    for name in ("fact_order_item", "dim_customer", "dim_product", "dim_order_location", "dim_shipment", "dim_date"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def rows(frame) -> list[str]:
    return sorted(map(repr, frame.collect()))


def test_names_outlive_the_session_and_follow_the_data(spark, star_folder):
    jobs.publish_marts(spark, star_folder)
    later = spark.newSession()
    before = {name: rows(later.table(name)) for name in published.SOURCES}
    assert all(before.values())
    assert before[published.MONTHLY_MART] == rows(jobs.monthly_market_revenue(later, star_folder))
    trend = rows(jobs.market_trend_calendar(later, star_folder))

    fact = f"{star_folder}/fact_order_item.parquet"
    spark.read.parquet(fact).where("order_item_id % 3 = 0").write.mode("append").parquet(fact)
    mart = jobs.monthly_market_revenue(spark.newSession(), star_folder)
    after = {name: rows(later.table(name)) for name in published.SOURCES}
    assert after[published.MONTHLY_MART] == rows(mart) != before[published.MONTHLY_MART]
    assert after[published.CUSTOMER_SNAPSHOT] == before[published.CUSTOMER_SNAPSHOT]
    assert after[published.SEGMENT_SNAPSHOT] == before[published.SEGMENT_SNAPSHOT]
    assert rows(jobs.market_trend_calendar(later, star_folder)) != trend

    jobs.publish_marts(spark, star_folder)
    assert rows(later.table(published.CUSTOMER_SNAPSHOT)) != before[published.CUSTOMER_SNAPSHOT]
    assert rows(later.table(published.SEGMENT_SNAPSHOT)) != before[published.SEGMENT_SNAPSHOT]


def test_publishing_again_changes_nothing_and_builds_nothing(spark, star_folder):
    first = rows(jobs.publish_marts(spark, star_folder))
    files = {name: sorted(spark.table(name).inputFiles()) for name in published.SOURCES}
    assert rows(jobs.publish_marts(spark, star_folder)) == first
    assert {name: sorted(spark.table(name).inputFiles()) for name in published.SOURCES} == files


def test_views_over_files_show_added_rows(spark, star_folder):
    view = rows(jobs.create_view(spark, star_folder))
    fact = f"{star_folder}/fact_order_item.parquet"
    spark.read.parquet(fact).write.mode("append").parquet(fact)
    assert rows(spark.table("market_revenue")) != view


def test_a_key_that_is_twice_in_a_dimension_stops_the_job(spark, star_folder):
    customers = f"{star_folder}/dim_customer.parquet"
    spark.read.parquet(customers).write.mode("append").parquet(customers)
    with pytest.raises(ValueError, match="segment_revenue_snapshot"):
        jobs.publish_marts(spark, star_folder)


def test_report_matches_duckdb(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        assert_same(jobs.publish_marts(spark, folder), folder, published.PUBLISH_MARTS_SQL)
