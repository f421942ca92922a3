"""The jobs over the feed against batch answers, with the feed split into load batches and a restart.

The fact table is cut into files by load time; the first files are taken in, the job stops, the rest arrive and the
job resumes from its checkpoint.  The result must equal the batch computation over the latest version of every item,
with no batch lost or counted twice.
"""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
import pytest

from orderlens import jobs
from orderlens.operators.aggregates import latest_versions
from orderlens.plans.mart import customer_revenue_frame, monthly_market_revenue_frame
from orderlens.sources.star import Star
from orderlens.streaming.marts import CUSTOMER_REVENUE_STREAM_SQL, MONTHLY_MARKET_REVENUE_STREAM_SQL
from orderlens.streaming.upsert import UPSERT_ORDER_ITEMS_SQL, read_feed, take_in
from tests.compare import assert_same

DIMENSIONS = ["dim_customer", "dim_product", "dim_order_location", "dim_shipment", "dim_date"]
PARTS = 5


@pytest.fixture
def feed(odd_dir, tmp_path):
    """The folder of a star whose fact table is a folder, and a function that delivers its load batches up to a number."""
    for name in DIMENSIONS:
        pq.write_table(pq.read_table(os.path.join(odd_dir, f"{name}.parquet")), tmp_path / f"{name}.parquet")
    fact = pq.read_table(os.path.join(odd_dir, "fact_order_item.parquet")).sort_by("loaded_at")
    size = -(-fact.num_rows // PARTS)
    (tmp_path / "fact_order_item.parquet").mkdir()

    def deliver(upto: int) -> None:
        for k in range(upto):
            path = tmp_path / "fact_order_item.parquet" / f"{PARTS - k}.parquet"
            if not path.exists():
                pq.write_table(fact.slice(k * size, size), path)
                time.sleep(0.01)

    return str(tmp_path), deliver


def same(found, expected) -> bool:
    return found.count() == expected.count() > 0 and found.exceptAll(expected).count() == 0


def test_batches_are_taken_in_once_across_restarts(spark, odd_dir, feed, tmp_path):
    folder, deliver = feed
    for upto in (2, PARTS, PARTS):
        deliver(upto)
        arrived = take_in(read_feed(spark, f"{folder}/fact_order_item.parquet", max_files_per_trigger=1), str(tmp_path / "own"))
    assert same(arrived, Star.load(spark, odd_dir).fact)


def test_jobs_follow_the_feed(spark, feed):
    folder, deliver = feed
    for upto in (1, 3, PARTS):
        deliver(upto)
        star = Star.load(spark, folder)
        current = latest_versions(star.fact)
        assert same(jobs.upsert_order_items(spark, folder), current)
        assert same(jobs.monthly_market_revenue_stream(spark, folder), monthly_market_revenue_frame(star.with_fact(current)))
        assert same(jobs.customer_revenue_stream(spark, folder), customer_revenue_frame(current))


def test_a_table_that_was_written_again_under_its_name_is_read_again(spark, sf_small, odd_dir, tmp_path):
    for source in (sf_small, odd_dir):
        for name in (*DIMENSIONS, "fact_order_item"):
            pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), tmp_path / f"{name}.parquet")
        assert_same(jobs.upsert_order_items(spark, str(tmp_path)), source, UPSERT_ORDER_ITEMS_SQL)
        assert_same(jobs.monthly_market_revenue_stream(spark, str(tmp_path)), source, MONTHLY_MARKET_REVENUE_STREAM_SQL)
        assert_same(jobs.customer_revenue_stream(spark, str(tmp_path)), source, CUSTOMER_REVENUE_STREAM_SQL)


def test_the_latest_version_wins_in_any_order(spark, odd_dir):
    fact = Star.load(spark, odd_dir).fact
    early, late = fact.where("loaded_at < '2023-01-01'"), fact.where("loaded_at >= '2023-01-01'")
    expected = latest_versions(fact)
    for rows in (early.unionByName(late), late.unionByName(early), late.unionByName(early).unionByName(late)):
        assert same(latest_versions(rows), expected)
